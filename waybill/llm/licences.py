"""Licences that documents state, by sentence rules.

A text is cut into sentences, each sentence is normalised to lower-case words,
and known licence wording in it is replaced by its identifier. The identifiers
of a text, in order, are then matched against rules: ordered sequences that
stand for a licence. All of it is one projection of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of licences in normalised words, by identifier: what follows "licensed under the". `V` stands for "version", "v" or
# nothing, `BY` for the publisher that notices put before the version.
NAMES = {
    "mit": "(mit|expat)( license|(?= $))",
    "apache": "apache( software)?( license)?V2( 0)?",
    "gpl": "(gnu general public license(?!BYV[23])|(gnu )?gpl(?= $| license))",
    "gpl2": "(gnu general public license|(gnu )?gpl)BYV2( 0)?",
    "gpl3": "(gnu general public license|(gnu )?gpl)BYV3( 0)?",
    "lgpl2": "(gnu library general public license|(gnu )?lgpl)BYV2( 0)?(?! 1 )",
    "lgpl2.1": "(gnu lesser general public license|(gnu )?lgpl)BYV2 1",
    "lgpl3": "(gnu lesser general public license|(gnu )?lgpl)BYV3( 0)?",
    "agpl3": "(gnu affero general public license|(gnu )?agpl)BYV3( 0)?",
    "mpl2": "(mozilla public license|mpl)V2( 0)?",
    "epl1": "(eclipse public license|epl)V1( 0)?",
    "epl2": "(eclipse public license|epl)V2( 0)?",
    "bsd2": "(bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3": "(bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "isc": "isc license",
    "cc-by": "(cc by|creative commons attribution)( license)?V4 0",
    "cc-by-sa": "(cc by sa|creative commons attribution share ?alike)( license)?V4 0",
    "cc-by-nc": "(cc by nc|creative commons attribution non ?commercial)( license)?V4 0",
}

# Wording of notices that name no licence or spread over several sentences.
WORDING = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice( including the next paragraph)? shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "as-is": "the software is provided as is",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "neither the names? of|may not be used to endorse or promote products",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# Licence and the wording that states it, in this order; other sentences may stand between.
RULES = [
    ("MIT", ["mit"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("Apache-2.0", ["apache"]),
    ("GPL-2.0", ["gpl2"]),
    ("GPL-3.0", ["gpl3"]),
    ("GPL", ["gpl"]),
    ("LGPL-2.0", ["lgpl2"]),
    ("LGPL-2.1", ["lgpl2.1"]),
    ("LGPL-3.0", ["lgpl3"]),
    ("AGPL-3.0", ["agpl3"]),
    ("BSD-3-Clause", ["bsd3"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd2"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("MPL-2.0", ["mpl2"]),
    ("EPL-1.0", ["epl1"]),
    ("EPL-2.0", ["epl2"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("Unlicense", ["unlicense"]),
]

# A licence left out beside another one that says the same more exactly.
IMPLIED = [("BSD-2-Clause", "BSD-3-Clause"), ("GPL", "GPL-2.0"), ("GPL", "GPL-3.0")]

# Words that every known sentence has one of; other sentences need no normalising.
HINT = r"(?i)licen[sc]|permission|software|redistribut|\b(?:[al]?gpl|mpl|epl|bsd|apache|expat|cc.by|(?-i:MIT)\b)"

# What a sentence says before the name of the licence that holds; a denial does not count.
STATES = (
    r"((?<! not)(?<! never)(?<!n t) (licenses?|licensed|released|distributed|redistributed?|published|available|provided|offered|covered|is|are)"
    r"( (?!not |never |t )[^ ]+){0,6}? under| subject to)( the| an?)?( terms( and conditions)? of( the| an?)?)? "
)
SPDX = " spdx license identifier "


def _statements() -> dict[str, str]:
    """For each identifier in ``NAMES``, a pattern of sentences that state the licence by its name or its SPDX identifier."""
    spdx = {rule[0]: licence.lower().replace("-", " ").replace(".", " ") for licence, rule in RULES}
    names = {name: text.replace("BY", "( as published by the free software foundation)?( either)?").replace("V", "( version| v)? ?v?") for name, text in NAMES.items()}
    return {name: f"{STATES}{text} |{SPDX}{spdx[name]} " for name, text in names.items()}


def known_wording(words: Column) -> Column:
    """Identifiers of the licence wording in one sentence, given as normalised words with a blank on either side."""
    stated = F.array(*(F.when(words.rlike(text), name) for name, text in _statements().items()))
    stated = F.when(words.rlike(f"{STATES}|{SPDX}"), stated).otherwise(F.array().cast("array<string>"))
    return F.array_compact(F.concat(stated, F.array(*(F.when(words.rlike(f" ({text}) "), name) for name, text in WORDING.items()))))


def licence_statements(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and ``sentences`` (identifiers in order, each once a sentence) of every row that states a licence.

    A null or empty text states none. Sentences end at a full stop, question
    or exclamation mark before white space (not after "v."), or at an empty
    line. Markup tags are left out.
    """
    told = docs.where(F.col("text").rlike(HINT))
    cut = F.filter(F.split("text", r"\n\s*\n|(?<=[.!?])(?<!\b[vV]\.)\s+"), lambda s: s.rlike(HINT))
    plain = lambda s: F.regexp_replace(F.regexp_replace(F.lower(s), r"<[^<>]*>", " "), r"[^\p{L}\p{N}]+", " ")
    words = F.transform(cut, lambda s: F.concat(F.lit(" "), F.trim(F.replace(plain(s), F.lit("licence"), F.lit("license"))), F.lit(" ")))
    named = F.flatten(F.transform(words, known_wording))
    # Generators keep the optimiser from repeating the text work in each later expression.
    found = told.select("doc_id", F.explode(F.array(named)).alias("sentences")).where("size(sentences) > 0")
    joined = found.select("doc_id", "sentences", F.explode(F.array(F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")))).alias("order"))
    matches = [F.when(F.col("order").rlike(".*".join(f" {s} " for s in rule)), licence) for licence, rule in RULES]
    licences = F.array_distinct(F.array_compact(F.array(*matches)))
    for wide, exact in IMPLIED:
        licences = F.when(F.array_contains(licences, exact), F.array_remove(licences, wide)).otherwise(licences)
    return joined.select("doc_id", licences.alias("licences"), "sentences").where("size(licences) > 0")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return licence_statements(spark.read.parquet(f"{sf_dir}/documents.parquet"))
