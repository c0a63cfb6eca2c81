"""Licence texts found by the digest of their normal form.

Copies of a licence differ in case, punctuation, line breaks, the copyright line and spellings that
mean the same; a title may stand above them. After these are evened out, equal licences are equal
strings, so a hash join on a digest finds them. Whole texts are looked up, and so is each line, since
short notices stand alone on a line within other text. The headers that licences prescribe for source
files run over several lines, so their telling phrase is searched for in the text's words.

Defined results: a null or empty text, or one without words, matches nothing; repeated rows each
get their own result.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small

# Short licence texts and usual notices, as (licence, text); the folder license_texts has longer ones.
_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
KNOWN_TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. """ + _WARRANTY),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. """
     + _ISC_WARRANTY),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted. """ + _ISC_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]

_GNU = "general public license as published by the free software foundation either version"
# Phrases that tell which licence a source file's header names, as (licence, normalised words).
HEADERS = [
    ("Apache-2.0", "licensed under the apache license version 2 0 the license"),
    ("MPL-2.0", "subject to the terms of the mozilla public license version 2 0"),
    ("GPL-2.0", f"gnu {_GNU} 2 of the license"),
    ("GPL-3.0", f"gnu {_GNU} 3 of the license"),
    ("LGPL-2.0", f"gnu library {_GNU} 2 of the license"),
    ("LGPL-2.1", f"gnu lesser {_GNU} 2 1 of the license"),
    ("LGPL-3.0", f"gnu lesser {_GNU} 3 of the license"),
    ("AGPL-3.0", f"gnu affero {_GNU} 3 of the license"),
]

# Spellings that mean the same, as (pattern over normalised words, replacement).
SPELLINGS = [
    (r"\blicen[cs]e(d|s|e|es)?\b", "license$1"),
    (r"\bsub licen[cs]e\b|\bsublicence\b", "sublicense"),
    (r"\borganisation(s?)\b", "organization$1"),
    (r"\bnon infringement\b", "noninfringement"),
    (r"\bcopyright owner(s?)\b", "copyright holder$1"),
    (r"\bv(?:ersion)? ?([0-9])", "version $1"),
    (r"\bhttps? (?:www )?", ""),
    # The BSD licences number their conditions or not, and name their owner.
    (r"\b[0-9] (redistributions (?:of|in)|neither the name) ", "$1 "),
    (r"\bneither the names? of .{1,200}? nor the names of (?:its|their|other) contributors", "neither the name nor contributors"),
]

# A first line that only names the licence. Its repeats are possessive ("*+"), which Java matches in a loop; others take
# stack for every repeat, and a text of some thousand such words would end the executor.
TITLE = (r"(?:(?:the|new|simplified|modified|revised|mit|expat|isc|0bsd|bsd|zero|[0-9]|clause|apache|mozilla|gnu|lesser|library|"
         r"affero|general|public|free|documentation|software) )*+licen[cs]e(?: (?:mit|isc|expat|version|v?[0-9]+))*+")
MAX_OPENINGS = 10_000  # first words of known texts that lines are compared with; with more, every line is looked up
TERMS_END = " end of terms and conditions"


def _lines(text: Column) -> Column:
    """Lines in lower case with single blanks for punctuation; copyright lines are left out.

    A line that only carries a copyright statement starts with the word, the sign or "(c)"; one where
    a sentence about copyright goes on stays.
    """
    kept = F.filter(F.split(F.lower(text), r"\R"), lambda x: ~x.rlike(r"^\W*(?:copyright\b(?!,|\s+(?:holder|owner|notice|licen|law|statement|disclaimer|interest|permission|treat|(?:or|and|on|to|in|is|for|resulting)\b))|©|\(c\))|^\W*all rights reserved\W*$"))
    words = F.transform(kept, lambda x: F.trim(F.regexp_replace(x, r"[^\p{L}\p{N}]+", " ")))
    return F.filter(words, lambda x: x != "")


def _spelled(words: Column) -> Column:
    for pattern, spelling in SPELLINGS:
        words = F.regexp_replace(words, pattern, spelling)
    return words


def _body(lines: Column) -> Column:
    """The normal form of a whole text: its words without a title above them."""
    return _spelled(F.translate(F.regexp_replace(F.array_join(lines, "\n"), rf"^(?:{TITLE}\n)++", ""), "\n", " "))


def known_texts(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences, notices and headers that come with this package."""
    whole = [(f.name.removesuffix(".txt").split(" ")[0], f.read_text("utf-8"))
             for f in files("quarry.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    names = sorted({name for name, _ in [*whole, *KNOWN_TEXTS, *HEADERS]})
    tags = [(name, f"SPDX-License-Identifier: {name}{end}") for name in names
            for end in (("", "+", "-only", "-or-later") if "GPL" in name or "GFDL" in name else ("",))]
    return spark.createDataFrame([*whole, *KNOWN_TEXTS, *HEADERS, *tags], "license string, text string")


def known_digests(spark: SparkSession, texts: DataFrame | None = None) -> DataFrame:
    """(digest, license, opening) of a table of licence texts (license, text), one row per digest; by default of
    ``known_texts``. ``opening`` is the first word. What follows the end of a licence's terms, and that line, may be missing in copies."""
    body = (known_texts(spark) if texts is None else texts).select("license", _body(_lines(F.col("text"))).alias("body"))
    forms = F.array("body", F.regexp_replace("body", f"{TERMS_END}.*", TERMS_END), F.regexp_replace("body", f"{TERMS_END}.*", ""))
    return body.select("license", F.explode(forms).alias("form")).where("form != ''").select(
        F.sha2("form", 256).alias("digest"), "license", F.substring_index("form", " ", 1).alias("opening")).groupBy("digest").agg(
        F.min("license").alias("license"), F.min("opening").alias("opening"))


def find_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, license, notices) per row of ``docs``.

    ``license``: the licence that the whole text is, or null. ``notices``: the distinct licences that
    single lines are or a header within the text names, sorted; empty if none.
    """
    # Only a line that starts like a known text can be one, so the others need no digest.
    openings = [r["opening"] for r in known.select("opening").distinct().limit(MAX_OPENINGS + 1).collect()]
    start = lambda x: F.substring_index(_spelled(F.concat(F.substring_index(x, " ", 6), F.lit(" "))), " ", 1)
    notices = F.col("lines") if len(openings) > MAX_OPENINGS else F.filter("lines", lambda x: start(x).isin(openings))
    headers = F.filter(F.array(*[F.lit(phrase) for _, phrase in HEADERS]), lambda x: F.contains(F.col("body"), x))
    unit = lambda whole, words: F.struct(F.lit(whole).alias("whole"), F.sha2(words, 256).alias("digest"))
    units = (docs.select(F.col(key).alias("key"), _lines(F.coalesce(F.col(text), F.lit(""))).alias("lines"))
             .withColumn("row", F.monotonically_increasing_id())
             .select("key", "row", "lines", _body(F.col("lines")).alias("body"))
             .select("key", "row", F.explode(F.concat(
                 F.array(unit(True, F.col("body"))), F.transform(notices, lambda x: unit(False, _spelled(x))),
                 F.transform(headers, lambda x: unit(False, x)))).alias("unit"))
             .select("key", "row", "unit.*"))
    found = units.join(broadcast_if_small(known.select("digest", "license"), 10_000), "digest", "left")
    return found.groupBy("row", "key").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    ).select(F.col("key").alias(key), "license", "notices")
