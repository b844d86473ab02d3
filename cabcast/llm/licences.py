"""Find known licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright line.  The canonical form removes those differences; its digest
is then looked up with a hash join, so the cost doesn't grow with the number
of known licences.  A document is looked up as a whole, and so is each of its
lines, since short licence notices fill one line.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm.tables import written

#: Spellings that licence texts treat as the same, as whole words, after punctuation has gone.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "organisation": "organization", "authorised": "authorized", "merchantibility": "merchantability",
    "non infringement": "noninfringement", "copyright holder": "copyright owner", "copyright holders": "copyright owners",
    "v 2": "version 2", "v2": "version 2", "v 3": "version 3", "v3": "version 3",
}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n(©]*(copyright\s*(\(c\)|©|\d|[\[{<])|\(c\)\s*(copyright|\d)|©|all rights reserved)[^\n]*$"

#: Title lines that usually stand before a text, which is stored without them.
TITLES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "Apache-2.0": ["Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache License\nVersion 2.0, January 2004"],
    "Artistic-1.0-Perl": ["The Artistic License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause Simplified License",
                     "Simplified BSD License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause New or Revised License",
                     "New BSD License", "Modified BSD License", "BSD License", "The BSD License"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "BlueOak-1.0.0": ["Blue Oak Model License\nVersion 1.0.0"],
    "CC0-1.0": ["Creative Commons Legal Code\nCC0 1.0 Universal", "CC0 1.0 Universal"],
    "GFDL-1.2": ["GNU Free Documentation License\nVersion 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License\nVersion 1.3, 3 November 2008"],
    "GPL-1.0": ["GNU General Public License\nVersion 1, February 1989"],
    "GPL-2.0": ["GNU General Public License\nVersion 2, June 1991"],
    "GPL-3.0": ["GNU General Public License\nVersion 3, 29 June 2007"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "LGPL-2.0": ["GNU Library General Public License\nVersion 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License\nVersion 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License\nVersion 3, 29 June 2007"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT"],
    "MPL-1.1": ["Mozilla Public License\nVersion 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "Unicode-3.0": ["Unicode License v3"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"],
}
#: Instructions for using a licence follow this line and are often left out, with or without the line.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical(text: Column, lines: bool = False) -> Column:
    """Lower-case words with single spaces, known spellings and no copyright line.

    With ``lines``, line breaks stay and each line is canonical by itself.
    """
    gap = r"[^\p{L}\p{N}\n]+" if lines else r"[^\p{L}\p{N}]+"
    words = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), gap, " ")
    either = "|".join(sorted(SPELLINGS, key=len, reverse=True)).replace(" ", r"\s+")
    spelled = words
    for found, kept in SPELLINGS.items():  # two words may stand on two lines, which stay apart
        if " " in found and " " in kept:
            found, kept = found.replace(" ", r"(\s+)"), kept.replace(" ", "$1")
        elif " " in found:
            found, kept = found.replace(" ", r"(?: |(\s+))"), f"{kept}$1"
        spelled = F.regexp_replace(spelled, rf"\b{found}\b", kept)
    spelled = F.when(words.rlike(rf"\b({either})\b"), spelled).otherwise(words)
    return F.regexp_replace(spelled, r"(?m)^ +| +$", "")


def usual_forms(licence: str, text: str) -> list[str]:
    """``text`` as it is, then with its usual titles, endings, link schemes and list marks."""
    forms = [text]
    if END_OF_TERMS in text:
        terms = text.partition(END_OF_TERMS)[0]
        forms += [terms + END_OF_TERMS, terms]
    if licence.startswith(("BSD", "Zlib")):
        forms += [re.sub(r"(?m)^\s*\d\.\s+", "", f) for f in forms]
    titled = forms + [f"{title}\n\n{f}" for title in TITLES.get(licence, []) for f in forms]
    return list(dict.fromkeys(
        titled + [re.sub(r"\bhttps?://", scheme, f) for scheme in ("http://", "https://") for f in titled]))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and notices that come with the library, each in all its usual forms.

    A file's name is the licence's, up to a plus sign if there are several wordings.
    """
    folder = resources.files(__package__) / "licence_texts"
    files = [(f.name.removesuffix(".txt").partition("+")[0], f.read_text("utf-8")) for f in sorted(folder.iterdir(), key=lambda f: f.name)]
    rows = [(licence, form) for licence, text in files for form in usual_forms(licence, text)]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row per document, licence and scope: how often the licence is the whole ``text`` or a whole ``line``.

    ``licences`` holds (licence, text); texts that are equal in canonical form
    count for each of their names.  Documents without a licence, null and
    blank texts give no row.  A one-line document is reported as ``text``.
    Rows that share a doc_id are counted together.
    """
    told = F.col("digest") != F.sha2(F.lit(""), 256)  # blank texts and lines say nothing
    known = written(  # as a table its size is known, which tells whether to broadcast it
        licences.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")).where(told).distinct(), "licence-digests")
    scoped = docs.select("doc_id", F.split(canonical(F.col("text"), lines=True), "\n").alias("lines"))
    whole = F.trim(F.regexp_replace(F.array_join("lines", " "), " +", " "))
    units = F.concat(
        F.array(F.struct(F.lit("text").alias("scope"), F.sha2(whole, 256).alias("digest"))),
        F.when(F.size("lines") > 1, F.transform("lines", lambda x: F.struct(F.lit("line").alias("scope"), F.sha2(x, 256).alias("digest"))))
        .otherwise(F.array()),
    )
    return (
        scoped.where(F.col("lines").isNotNull()).select("doc_id", F.inline(units)).where(told)
        .join(known, "digest")
        .groupBy("doc_id", "licence", "scope").agg(F.count(F.lit(1)).alias("found"))
    )
