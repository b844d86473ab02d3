"""Link texts whose sets overlap, however many of them are alike.

A group of more than a block's size is dealt into pairs of blocks, so a task
holds two blocks at most.  Tasks return sums and a spanning tree of the links
they find, never the links themselves, whose number would grow with the square
of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.components import components, labels_within
from cabcast.llm.tables import written

#: Rows of a group that one task compares with one another.
BLOCK = 1024
#: Elements of their sets that it compares at once, on average.
ELEMENTS = 1 << 22
#: Size of the filter that keeps texts without a possible partner out of a shuffle: 8 MB.
FILTER_BITS = 1 << 26
SKETCH = "id long, doc_id string, hash long, size long, digest binary, signature binary"
#: Makes a task's function from a text to the sorted hashes of its set, or None if it has no set.
SetMaker = Callable[[], Callable[[str | None], np.ndarray | None]]


def with_company(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs more than once, with that number as ``members``.

    Rows are counted before they are shuffled, and the join may split a
    frequent key.
    """
    counted = rows.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return rows.join(counted, key)


def probably_in(rows: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose ``key`` occurs in ``wanted``, and few others: to be used before a shuffle.

    Each wanted key sets one of ``FILTER_BITS`` bits, so what is broadcast has
    the same size however many keys there are.
    """
    bit = F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))
    bits = wanted.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_bucket")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def blocks(rows: DataFrame, key: str, count: Column) -> DataFrame:
    """Rows (with ``id``) with ``group``: each group is dealt into ``count`` blocks and every pair of them.

    ``side`` tells a row's block in its pair: 0 or 1, or 2 where a block meets itself.
    """
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("_count")).cast("int")
    dealt = rows.withColumn("_count", F.ceil(count).cast("int")).withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
    side = F.when(F.col("_own") == F.col("_other"), 2).otherwise((F.col("_own") > F.col("_other")).cast("int"))
    group = F.when(F.col("_count") == 1, F.col(key)).otherwise(
        F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
    return dealt.withColumn("side", side).withColumn("group", group).drop("_count", "_own", "_other")


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Sorted rows again, cut only between groups."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        cut = int(np.searchsorted(batch[key].to_numpy(), batch[key].iloc[-1]))
        if held and (cut or held[-1][key].iloc[-1] != batch[key].iloc[0]):
            yield pd.concat([*held, batch[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield batch[:cut]
        held.append(batch[cut:].reset_index(drop=True))
    if held:
        yield pd.concat(held, ignore_index=True)


def alike(least: dict[int, int], hashes: int):
    """A task that links the rows of a group whose ``signature`` values agree often enough.

    ``least`` tells for growing numbers of compared values how many must agree
    for the pair to stay.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "group"):
            ids, group = rows["id"].to_numpy(), rows["group"].to_numpy()
            values = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(-1, hashes)
            later = np.searchsorted(group, group, side="right") - np.arange(len(group)) - 1
            total, kept = np.cumsum(later), []
            start = 0
            while start < len(rows):  # about a million pairs at a time
                done = total[start] - later[start]
                stop = max(start + 1, int(np.searchsorted(total, done + 1_000_000)))
                a = np.repeat(np.arange(start, stop), later[start:stop])
                b = a + 1 + np.arange(len(a)) - (total[start:stop] - later[start:stop] - done)[a - start]
                matches, seen = np.zeros(len(a), int), 0
                for n, needed in least.items():
                    matches = matches + (values[a, seen:n] == values[b, seen:n]).sum(1)
                    stay, seen = matches >= needed, n
                    a, b, matches = a[stay], b[stay], matches[stay]
                kept.append((a, b))
                start = stop
            a, b = (np.concatenate(x) for x in zip(*kept))
            root = labels_within(len(rows), a, b)
            tied = root != np.arange(len(rows))
            yield pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]}).drop_duplicates()

    return compare


def _overlaps(found: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of some sorted sets."""
    of = np.repeat(np.arange(len(found)), [len(f) for f in found])
    _, at, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    of, at = of[shared[at]], column[at[shared[at]]]
    order = np.argsort(at, kind="stable")
    of, at = of[order], at[order]
    sums = np.zeros((len(found), len(found)))
    for start in range(0, int(shared.sum()), 4096):
        some = slice(*np.searchsorted(at, [start, start + 4096]))
        held = np.zeros((len(found), min(4096, int(shared.sum()) - start)), np.float32)
        held[of[some], at[some] - start] = 1
        sums += held @ held.T
    return sums


def _links(threshold: float, maker: SetMaker):
    """A task that makes the sets of a group from its texts and compares them."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        set_of = maker()
        for rows in whole_groups(batches, "group"):
            for _, own in rows.groupby("group", sort=False):
                found = [set_of(t) for t in own["text"]]
                sizes, side, ids = np.array([len(f) for f in found]), own["side"].to_numpy(), own["id"].to_numpy()
                shared = _overlaps(found)
                linked = shared / (sizes[:, None] + sizes - shared) >= threshold
                linked &= (side[:, None] != side) | (side[:, None] == 2)
                np.fill_diagonal(linked, False)
                order = np.argsort(ids)
                root = np.empty(len(ids), np.int64)
                root[order] = ids[order][labels_within(len(ids), *np.nonzero(linked[np.ix_(order, order)]))]
                yield pd.DataFrame({"id": ids, "links": linked @ own["copies"].to_numpy(), "root": root})

    return link


def linked_sets(
    sets: DataFrame, texts: DataFrame, maker: SetMaker, signatures: DataFrame, bands: int, least: dict[int, int], hashes: int, threshold: float,
) -> DataFrame:
    """(id, component, links) of every set that has a link; a component is named by its smallest id.

    ``sets`` holds distinct sets (id, doc_id, hash, size, copies) and
    ``signatures`` holds (id, signature), ``hashes`` 16-bit values each.  Sets
    that agree in one of the ``bands`` are candidates, ``least`` prunes them by
    their signatures, and only then the sets themselves are compared, made by
    ``maker`` from their ``texts`` (doc_id, hash, text).  ``links`` counts a
    linked set as often as it has copies.
    """
    width = 2 * hashes // bands
    band = F.explode(F.array(*[
        F.xxhash64(F.expr(f"substring(signature, {width * k + 1}, {width})"), F.lit(k)) for k in range(bands)]))
    met = with_company(signatures.select("id", band.alias("band")), "band")
    candidates = blocks(met.join(signatures, "id"), "band", F.col("members") / BLOCK)
    edges = (
        candidates.select("group", "id", "signature").repartition("group").sortWithinPartitions("group")
        .mapInPandas(alike(least, hashes), "a long, b long"))
    clusters = components(edges).withColumnRenamed("node", "id").join(sets, "id")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("total"))
    members = written(clusters.join(sizes, "component"), "clusters")  # its known size tells whether to broadcast it
    share = F.greatest(F.col("members") / BLOCK, F.col("total") / ELEMENTS)
    linked = written(
        blocks(_with_texts(members, texts), "component", share).select("group", "id", "side", "copies", "text")
        .repartition("group").sortWithinPartitions("group")
        .mapInPandas(_links(threshold, maker), "id long, links long, root long"), "links")
    found = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    return found.join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id")


def _sketches(maker: SetMaker, signature: Callable[[np.ndarray], np.ndarray]):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        set_of = maker()
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch[start:start + 256]
                found = [set_of(t) for t in some["text"]]
                yield pd.DataFrame({
                    "id": some["id"].to_numpy(), "doc_id": some["doc_id"].to_numpy(), "hash": some["hash"].to_numpy(),
                    "size": [0 if f is None else len(f) for f in found],
                    "digest": [None if f is None else blake2b(f.tobytes(), digest_size=16).digest() for f in found],
                    "signature": [None if f is None or not len(f) else signature(f).tobytes() for f in found]})

    return sketch


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Members of clusters (doc_id, hash) with their text, each once.

    Only texts that probably belong to a member are shuffled, and repeated rows
    are reduced to one before that.
    """
    key = ["doc_id", "hash"]
    named = F.coalesce("doc_id", F.lit(""))  # no doc_id is empty, so null ones can be joined as such
    members = members.withColumn("doc_id", named)
    found = probably_in(texts.withColumn("doc_id", named), members, key)
    return found.groupBy(key).agg(F.min("text").alias("text")).join(members, key)


def classes(
    docs: DataFrame, maker: SetMaker, signature: Callable[[np.ndarray], np.ndarray], bands: int, least: dict[int, int], hashes: int, threshold: float,
) -> DataFrame:
    """(doc_id, hash, size, head, links) for every row of ``docs`` (doc_id, text).

    Rows whose sets are equal, or overlap by ``threshold``, are linked, and
    ``links`` counts them.  ``hash`` is the text's; with the doc_id it tells
    apart texts that share an id.  ``head`` holds the smallest such pair among
    all rows that links connect, or null where none has a doc_id.
    """
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    sketches = written(texts.select(F.monotonically_increasing_id().alias("id"), "*").mapInPandas(_sketches(maker, signature), SKETCH), "sketches")
    number = F.col("doc_id").cast("long")
    head = F.when(number.isNotNull(), F.struct(number.alias("doc_id"), "hash"))
    copies = sketches.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min(head).alias("head"))
    first = written(copies.join(sketches.select("id", "doc_id", "hash", "size"), "id"), "distinct-sets")
    signatures = sketches.where("signature is not null").select("id", "signature").join(first.select("id"), "id", "left_semi")
    linked = linked_sets(
        first.select("id", "doc_id", "hash", "size", "copies"), texts, maker, signatures, bands, least, hashes, threshold)
    named = linked.join(first.select("id", "head"), "id")
    heads = named.groupBy("component").agg(F.min("head").alias("shared"))
    known = first.select("digest", "id", "copies", "head").join(linked.join(heads, "component"), "id", "left").select(
        "digest", F.coalesce("shared", "head").alias("known"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return sketches.select("doc_id", "hash", "size", "digest").join(known, "digest", "left").select(
        number.alias("doc_id"), "hash", "size", F.coalesce("known", head).alias("head"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))
