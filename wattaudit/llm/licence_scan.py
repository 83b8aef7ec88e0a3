"""Recognising licence notices sentence by sentence.

A text is cut into sentences, each is normalised, and the known licence phrases
in it are replaced by identifiers, in order. Rules then match sequences of
identifiers: the phrases of a rule must follow each other in order, with nothing
but unknown text between them. The longest rule that fits at a place explains
it, so a BSD notice of three clauses is not reported as one of two, and the
closing sentences of a GNU notice are not reported as a licence of their own.
The full text of a GNU licence also explains the related licences it mentions. A
sentence that says what a work is not licensed under names no licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattaudit.llm.words import let

#: The GNU licences as notices write them.
GNU = {
    "lgpl": "gnu (?:lesser|library) general public license",
    "agpl": "gnu affero general public license",
    "gpl": "gnu general public license",
}
#: Versions of the GNU licences: identifier, licence, version as a regular expression.
GNU_VERSIONS = (
    ("gpl3", "GPL-3.0", "3"),
    ("gpl2", "GPL-2.0", "2"),
    ("lgpl3", "LGPL-3.0", "3"),
    ("lgpl21", "LGPL-2.1", r"2\.1"),
    ("lgpl2", "LGPL-2.0", "2"),
    ("agpl3", "AGPL-3.0", "3"),
)
CC_BY = r"(?:cc by|creative commons attribution)"
CC_NC, CC_SA, CC_ND = " (?:nc|non ?commercial)", " (?:sa|share ?alike)", " (?:nd|no ?deriv(?:ative)?s?)"
#: Known phrases, normalised (lower case, runs of other characters than letters, digits and dots turned into one
#: space), as regular expressions; the first that matches at a place names it.
PHRASES = (
    ("denied", r"not (?:released|licensed|distributed|available|covered) (?:under|by)\b.*?(?= but\b|$)"),
    ("apache2", r"apache licen[sc]e (?:version |v\.? ?)?2(?:\.0)?"),
    ("mit", r"(?:mit licen[sc]e|licen[sc]e mit)"),
    ("mitgrant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mitnotice", r"above copyright notice and this permission notice shall be included"),
    ("isc", r"permission to use copy modify and or distribute this software\b.*?\bprovided that the above copyright notice"),
    ("bsdzero", r"permission to use copy modify and or distribute this software\b.*?\bis hereby granted"),
    ("unlicense", r"free and unencumbered software released into the public domain"),
    ("zlib", r"altered source versions must be plainly marked as such"),
    ("epl2", r"eclipse public license (?:version |v\.? ?)?2\.0"),
    *[
        (f"{known}text", rf"{GNU[known.rstrip('0123456789')]} version {version} (?:[0-9]+ )?(?:february|june|november) [0-9]{{4}}")
        for known, _, version in GNU_VERSIONS
    ],
    *[(f"{family}ref", rf"(?:see the {name} for more details|received a copy of the {name})") for family, name in GNU.items()],
    *[
        (
            known,
            rf"(?:{GNU[known.rstrip('0123456789')]}(?: as published by the free software foundation)?(?: either)? (?:version |v\.? ?)"
            rf"|{known.rstrip('0123456789')} ?(?:version |v\.? ?)?){version}(?:\.0)?(?!\.?[0-9])",
        )
        for known, _, version in GNU_VERSIONS
    ],
    *GNU.items(),
    ("orlater", r"(?:any later version|or later)"),
    ("mpl2", r"mozilla public license (?:v\. |version )?2\.0"),
    ("bsduse", r"redistribution and use in source and binary forms\b.*?\bpermitted"),
    ("bsdsource", r"redistributions of source code must retain the above copyright notice"),
    ("bsdbinary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsdnames", r"neither the name\b.*?\bmay be used to endorse or promote products"),
    ("ccbyncsa", CC_BY + CC_NC + CC_SA),
    ("ccbyncnd", CC_BY + CC_NC + CC_ND),
    ("ccbync", CC_BY + CC_NC),
    ("ccbysa", CC_BY + CC_SA),
    ("ccbynd", CC_BY + CC_ND),
    ("ccby", CC_BY),
    ("cc0", r"(?:cc0|dedicated to the public domain)"),
    ("reserved", r"all rights reserved"),
)
GNU_REFERENCES = "(?: [al]?gplref)*+"
#: Sequences of identifiers, as regular expressions, and the licence each stands for; longer ones come first.
RULES = (
    *[(f"{known}text(?: (?!\\S*text\\b)(?:[al]?gpl[a-z0-9]*|orlater))*+", name) for known, name, _ in GNU_VERSIONS],
    ("bsduse bsdsource bsdbinary bsdnames", "BSD-3-Clause"),
    ("bsduse bsdsource bsdbinary", "BSD-2-Clause"),
    ("mitgrant mitnotice", "MIT"),
    *[(f"{known} orlater{GNU_REFERENCES}", f"{name}-or-later") for known, name, _ in GNU_VERSIONS],
    *[(f"{known}{GNU_REFERENCES}", name) for known, name, _ in GNU_VERSIONS],
    (f"lgpl(?:ref)?{GNU_REFERENCES}", "LGPL"),
    (f"agpl(?:ref)?{GNU_REFERENCES}", "AGPL-3.0"),
    (f"gpl(?:ref)?{GNU_REFERENCES}", "GPL"),
    ("apache2", "Apache-2.0"),
    ("mit", "MIT"),
    ("mitgrant", "MIT"),
    ("isc", "ISC"),
    ("bsdzero", "0BSD"),
    ("unlicense", "Unlicense"),
    ("zlib", "Zlib"),
    ("epl2", "EPL-2.0"),
    ("mpl2", "MPL-2.0"),
    ("ccbyncsa", "CC-BY-NC-SA"),
    ("ccbyncnd", "CC-BY-NC-ND"),
    ("ccbync", "CC-BY-NC"),
    ("ccbysa", "CC-BY-SA"),
    ("ccbynd", "CC-BY-ND"),
    ("ccby", "CC-BY"),
    ("cc0", "CC0-1.0"),
    ("reserved", "All-rights-reserved"),
)
# A sentence without any of these words is in no known notice.
HINT = r"(?i)licen[sc]e|permission|redistribution|neither\W+the\W+name|later\W+version|altered\W+source|\b[al]?gpl|creative\W+commons|\bcc|public\W+domain|rights\W+reserved"
# An SPDX line names its licences itself: identifiers joined by AND or OR, each perhaps WITH an exception.
SPDX_TAG = "(?i:SPDX[- ]License[- ]Identifier:)"
SPDX_NAME = r"[(\x20\t]*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?[)\x20\t]*"
SPDX = rf"{SPDX_TAG}{SPDX_NAME}(?:\b(?:AND|OR|WITH)\b{SPDX_NAME})*+"


def first_known(text: Column, known: tuple[tuple[str, str], ...]) -> Column:
    """The name of the first (pattern, name) whose pattern the whole text matches."""
    return F.coalesce(*[F.when(text.rlike(f"^(?:{pattern})$"), F.lit(name)) for pattern, name in known])


def spdx_ids(sentence: Column) -> Column:
    """``spdx:`` and the licence for each one that SPDX lines name; "only" is left out, as in the names of :data:`RULES`."""
    lines = F.array_join(F.regexp_extract_all(sentence, F.lit(SPDX), F.lit(0)), " ")
    names = F.regexp_replace(F.regexp_replace(lines, rf"{SPDX_TAG}|\bWITH\s+[^\s()]+|\b(?:AND|OR)\b(?![.:+-])|[()]", " "), r"(?i)-only(?=\s|$)", "")
    names = F.regexp_replace(names, r"(?<=[0-9])\+(?=\s|$)", "-or-later")
    return F.transform(F.regexp_extract_all(names, F.lit(r"\S+"), F.lit(0)), lambda name: F.concat(F.lit("spdx:"), name))


def phrase_ids(sentence: Column) -> Column:
    """Identifiers of the known phrases in a sentence, in order."""
    # A plus sign after a GNU version, as in "GPLv3+", stands for later ones.
    spelt_out = F.regexp_replace(F.lower(sentence), r"(gpl[ v-]{0,3}[0-9](?:\.[0-9])?)\+", "$1 or later")
    plain = F.trim(F.regexp_replace(spelt_out, r"[^\p{L}\p{N}.]+", " "))
    known = tuple((pattern, name) for name, pattern in PHRASES)
    found = F.regexp_extract_all(plain, F.lit(rf"\b(?:{'|'.join(pattern for pattern, _ in known)})\b"), F.lit(0))
    return F.transform(found, lambda phrase: first_known(phrase, known))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the text's known licence phrases, in order. Wrapped notices are read across single line breaks."""
    # Sentences end at a full stop before white space, but for that of "v. 2.0", and at a blank line; an SPDX line starts one.
    pieces = F.split(text, rf"(?<=[.!?])(?<!\b[vV]\.)\s+|\n\s*\n|(?={SPDX_TAG})")
    none = F.array().cast("array<string>")

    def of(sentence: Column) -> Column:
        tagged = F.when(sentence.rlike(SPDX_TAG), spdx_ids(sentence)).otherwise(none)
        return F.concat(tagged, phrase_ids(F.regexp_replace(sentence, SPDX, " ")))

    return F.when(text.rlike(HINT), F.flatten(F.transform(F.filter(pieces, lambda piece: piece.rlike(HINT)), of))).otherwise(none)


def licences(ids: Column) -> Column:
    """Distinct licences whose rules match the sequence of identifiers, by name."""
    rules = "|".join(pattern for pattern, _ in RULES)
    found = F.regexp_extract_all(F.array_join(ids, " "), F.lit(rf"(?<!\S)(?:spdx:\S+|{rules})(?!\S)"), F.lit(0))

    def name(match: Column) -> Column:
        given = F.regexp_replace(match, "^spdx:", "")
        usual = [F.when(F.lower(given) == known.lower(), known) for known in sorted({known for _, known in RULES})]
        return F.when(match.startswith("spdx:"), F.coalesce(*usual, given)).otherwise(first_known(match, RULES))

    return F.array_sort(F.array_distinct(F.transform(found, name)))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, sentences, licences) of every document, one row per input row.

    ``sentences`` lists the known licence phrases in order, ``licences`` the
    licences they make up; both are empty for a null or empty text and for one
    without a notice. Repeated notices count once in ``licences``.
    """
    rows = docs.select(F.col(id_col).alias("id"), sentence_ids(F.coalesce(F.col(text_col), F.lit(""))).alias("sentences"))
    none = F.array().cast("array<string>")
    found = F.when(F.size("sentences") > 0, let(F.col("sentences"), licences)).otherwise(none)
    return rows.select(F.col("id").alias(id_col), "sentences", found.alias("licences"))
