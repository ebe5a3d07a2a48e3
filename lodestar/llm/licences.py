"""Licence notices in texts, recognised sentence by sentence.

A text is brought to one form, and known sentences of licences are looked up in it.
Notices are often wrapped, so a line end may end a sentence or stand within it, and
so may a colon or semicolon; a full stop always ends it. A licence applies where the
sentences of one of its rules occur in the rule's order; others may stand between
them. All of it is done by Spark's own functions on each row, so no text is shuffled.
"""

from __future__ import annotations

import re
import string
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.quality_rules import let
from lodestar.sources.tables import read_table

# Known sentences of licence notices, in lower case without punctuation except dots inside numbers and names.
# Parts in brackets with a question mark may be absent, a bar parts choices, and <name> stands for any holder or work.
THING = "((this|the) (project|work|software|program|code|file|package|library) is )?"
DETAILS = "( see( the)? license(.md|.txt)?( file)? for( more)? details)?"
SENTENCES = {
    "apache notice": "licensed under the apache license version 2.0( the license)?",
    "apache notice 2": f"{THING}(licensed|released|distributed) under( the terms of)? the apache( software)? license( version)? 2.0{DETAILS}",
    "apache condition": "you may not use this file except in compliance with the license",
    "mit notice": "released under the mit license",
    "mit notice 2": "licensed under the mit license",
    "mit notice 3": f"{THING}(licensed|released|distributed) under( the terms of)? the mit license( mit)?{DETAILS}",
    "permission grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"
    "( including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions)?",
    "notice retained": "the above copyright notice and this permission notice( including the next paragraph)? shall be included in all copies or substantial portions of the software",
    "gpl 3 notice": "this work is licensed under the gnu general public license version 3",
    "gpl 3 notice 2": "licensed under the gnu general public license version 3",
    "gpl 2 notice": "this work is licensed under the gnu general public license version 2",
    "gpl 3 terms": "(this program is free software )?you can redistribute it and or modify it under the terms of the gnu general public license"
    "( version 3)? as published by the free software foundation( either)? version 3 of the license( or at your option any later version)?",
    "gpl 2 terms": "(this program is free software )?you can redistribute it and or modify it under the terms of the gnu general public license"
    " as published by the free software foundation( either)? version 2 of the license( or at your option any later version)?",
    "gpl 3 terms 2": "(this program is free software )?you can redistribute it and or modify it under the terms of the gnu general public license version 3 as published by the free software foundation",
    "gpl 2 terms 2": "(this program is free software )?you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "redistribution": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "source keeps notice": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "no endorsement": "neither the name of <name> nor the names of( its| other| any)? contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "no endorsement 2": "the names? of <name> may not be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl 2 notice": "(this source code form is )?subject to the terms of the mozilla public license v. 2.0",
    "lgpl 2.1 terms": "((this|the) (library|program) is free software )?you can redistribute it and or modify it under the terms of the gnu lesser general public license"
    " as published by the free software foundation either version 2.1 of the license( or at your option any later version)?",
    "lgpl 3 terms": "((this|the) (library|program) is free software )?you can redistribute it and or modify it under the terms of the gnu lesser general public license"
    " as published by the free software foundation either version 3 of the license( or at your option any later version)?",
    "agpl 3 terms": "(this program is free software )?you can redistribute it and or modify it under the terms of the gnu affero general public license"
    " as published by the free software foundation either version 3 of the license( or at your option any later version)?",
    "isc grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
    " provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "rights waived": "to the extent possible under law <name> has waived all copyright and related or neighboring rights to <name>",
    "public domain": "this work is in the public domain",
}
# Sentences that show a licence, in their order.
RULES = (
    ("Apache-2.0", ("apache notice",)),
    ("Apache-2.0", ("apache notice 2",)),
    ("MIT", ("mit notice",)),
    ("MIT", ("mit notice 2",)),
    ("MIT", ("mit notice 3",)),
    ("MIT", ("permission grant", "notice retained")),
    ("GPL-3.0", ("gpl 3 notice",)),
    ("GPL-3.0", ("gpl 3 notice 2",)),
    ("GPL-3.0", ("gpl 3 terms",)),
    ("GPL-3.0", ("gpl 3 terms 2",)),
    ("GPL-2.0", ("gpl 2 notice",)),
    ("GPL-2.0", ("gpl 2 terms",)),
    ("GPL-2.0", ("gpl 2 terms 2",)),
    ("BSD-3-Clause", ("redistribution", "source keeps notice", "no endorsement")),
    ("BSD-3-Clause", ("redistribution", "source keeps notice", "no endorsement 2")),
    ("BSD-2-Clause", ("redistribution", "source keeps notice")),
    ("MPL-2.0", ("mpl 2 notice",)),
    ("LGPL-2.1", ("lgpl 2.1 terms",)),
    ("LGPL-3.0", ("lgpl 3 terms",)),
    ("AGPL-3.0", ("agpl 3 terms",)),
    ("ISC", ("isc grant",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("rights waived",)),
    ("Public domain", ("public domain",)),
)
# Creative Commons licences share their wording: conditions in short and in full, for each version.
CONDITIONS = {
    "BY": "attribution",
    "BY-SA": "attribution sharealike",
    "BY-NC": "attribution noncommercial",
    "BY-ND": "attribution noderivatives",
    "BY-NC-SA": "attribution noncommercial sharealike",
    "BY-NC-ND": "attribution noncommercial noderivatives",
}
for short, full in CONDITIONS.items():
    for version in ("3.0", "4.0"):
        notice = f"{short.lower()} {version} notice"
        SENTENCES[notice] = (
            f"((this|the) work is )?licensed under (cc {short.lower().replace('-', ' ')} {version}"
            f"|(a|the) creative commons {full} {version}( international| unported)? license)"
        )
        RULES += ((f"CC-{short}-{version}", (notice,)),)
# A line of a source file may name its licence by identifier.
for licence in sorted({name for name, _ in RULES} - {"Public domain"}):
    SENTENCES[f"identifier {licence}"] = f"spdx license identifier {licence.lower().replace('-', ' ')}( only| or later)?"
    RULES += ((licence, (f"identifier {licence}",)),)
# Marks that become spaces; a colon counts as a semicolon.
MARKS = "".join(c for c in map(chr, range(128)) if not c.isalnum() and c not in "\n.:; ")
# Where a sentence may start, with the number or letter of a list item, and where it may end.
START, END = r"(?:^|[\n;]|\. )[ .]*(?:[0-9a-d] )?", r"(?=[ .]*(?:[\n;]|\. |$))"


def sentence_pattern(sentence: str) -> str:
    """Regular expression of a known sentence in a text brought to one form."""
    escaped = sentence.replace(".", r"\.").replace("(", "(?:").replace(" ", r";?[ \n]")
    return escaped.replace("<name>", r"[^;]{1,500}?")


def rarest_word(sentence: str) -> str:
    """The longest word that every form of a known sentence has."""
    while "(" in sentence:
        sentence = re.sub(r"\([^()]*\)", " ", sentence)
    return max(re.findall("[a-z]+", sentence.replace("<name>", " ")), key=len)


def plain_text(text: Column) -> Column:
    """A text in lower case, with single spaces for its marks and none around line ends; a null text is empty."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase + ":" + MARKS, string.ascii_lowercase + ";" + " " * len(MARKS))
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(plain, " *;[; ]*", "; "), " {2,}", " "), " ?\n ?", "\n")


def licence_sentences(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences in a text, in order.

    Texts that lack the longest word of every sentence aren't searched any further.
    """
    patterns = {name: sentence_pattern(s) for name, s in sentences.items()}
    known = F.regexp_extract_all(plain_text(text), F.lit(f"{START}({'|'.join(patterns.values())}){END}"), F.lit(1))
    named = F.transform(known, lambda s: F.coalesce(*(F.when(s.rlike(f"^(?:{p})$"), F.lit(name)) for name, p in patterns.items())))
    possible = reduce(or_, (F.lower(text).contains(word) for word in sorted({rarest_word(s) for s in sentences.values()})))
    return F.when(possible, named).otherwise(F.array().cast("array<string>"))


def licences_of(found: Column, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> Column:
    """Sorted names of the licences whose rules match a sequence of sentence identifiers.

    A rule that begins another one, as two clauses begin three, counts only where the longer one fails.
    """

    def matches(ids: Column, rule: tuple[str, ...]) -> Column:
        if len(rule) == 1:
            return F.array_contains(ids, rule[0])
        wanted = F.array(*(F.lit(name) for name in rule))
        step = lambda done, name: F.when(F.get(wanted, done) == name, done + 1).otherwise(done)
        return F.aggregate(ids, F.lit(0), step) == len(rule)

    def applies(ids: Column, rule: tuple[str, ...]) -> Column:
        longer = (other for _, other in rules if len(other) > len(rule) and other[: len(rule)] == rule)
        return reduce(and_, (~matches(ids, other) for other in longer), matches(ids, rule))

    return let(found, lambda ids: F.array_sort(F.array_distinct(F.array_compact(F.array(*(F.when(applies(ids, rule), F.lit(name)) for name, rule in rules))))))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licences and the sentences that show them, one row per row of ``documents``."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).select("doc_id", licence_sentences(F.col("text")).alias("sentences"))
    return docs.select("doc_id", F.when(F.size("sentences") > 0, licences_of(F.col("sentences"))).otherwise(F.array().cast("array<string>")).alias("licences"), "sentences")
