"""Licences of texts by their sentences.

A text is cut into sentences. Each normalised sentence that a licence is known to use gets an
identifier, and the identifiers of a text, in order, are matched against ordered licence rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read

GNU_TERMS = "you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free software foundation"
GPL_TERMS, LGPL_TERMS, AGPL_TERMS = (GNU_TERMS.format(kind) for kind in ("general", "lesser general", "affero general"))
LATER = "either version {} of the license or at your option any later version"
# Sentences as they are cut, normalised: lower case, letters, digits and single spaces.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-asf": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-grant": f"this program is free software {GPL_TERMS} {LATER.format(3)}",
    "gpl2-grant": f"this program is free software {GPL_TERMS} {LATER.format(2)}",
    "gpl-grant-cut": f"{GPL_TERMS} {LATER.format(3)}",
    "gpl2-grant-cut": f"{GPL_TERMS} {LATER.format(2)}",
    "gpl-terms": GPL_TERMS,
    "gpl-later": LATER.format(3),
    "gpl2-later": LATER.format(2),
    "lgpl-terms": LGPL_TERMS,
    "lgpl21-later": LATER.format("2 1"),
    "lgpl-grant-cut": f"{LGPL_TERMS} {LATER.format(3)}",
    "lgpl21-grant-cut": f"{LGPL_TERMS} {LATER.format('2 1')}",
    "agpl-terms": AGPL_TERMS,
    "agpl-grant-cut": f"{AGPL_TERMS} {LATER.format(3)}",
    "mpl-form": "this source code form is subject to the terms of the mozilla public license v",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "reserved": "all rights reserved",
}
# Licence and the sentences that must follow one another, other known ones may stand between.
RULES = (
    ("MIT", ("mit-notice",)), ("MIT", ("mit-notice-2",)), ("MIT", ("mit-grant", "mit-keep")),
    ("Apache-2.0", ("apache-notice",)), ("Apache-2.0", ("apache-header",)), ("Apache-2.0", ("apache-asf",)),
    ("GPL-3.0", ("gpl3-notice",)), ("GPL-3.0", ("gpl-grant",)), ("GPL-2.0", ("gpl2-grant",)),
    ("GPL-3.0", ("gpl-grant-cut",)), ("GPL-2.0", ("gpl2-grant-cut",)),
    ("GPL-3.0", ("gpl-terms", "gpl-later")), ("GPL-2.0", ("gpl-terms", "gpl2-later")),
    ("LGPL-3.0", ("lgpl-grant-cut",)), ("LGPL-2.1", ("lgpl21-grant-cut",)),
    ("LGPL-3.0", ("lgpl-terms", "gpl-later")), ("LGPL-2.1", ("lgpl-terms", "lgpl21-later")),
    ("AGPL-3.0", ("agpl-grant-cut",)), ("AGPL-3.0", ("agpl-terms", "gpl-later")),
    ("MPL-2.0", ("mpl-form",)), ("Unlicense", ("unlicense",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")), ("ISC", ("isc-grant",)),
    ("CC-BY-4.0", ("cc-by",)), ("CC-BY-SA-4.0", ("cc-by-sa",)), ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("proprietary", ("reserved",)),
)
# Licences that a line "SPDX-License-Identifier: NAME" can name, and endings that GNU names may carry.
SPDX = ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "Unlicense", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")
SPDX_GNU = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
SPDX_LINES = {f"spdx-{name}{end}": name for names, ends in ((SPDX, ("",)), (SPDX_GNU, ("", "-only", "-or-later"))) for name in names for end in ends}
SENTENCES |= {line: re.sub("[^a-z0-9]+", " ", line.replace("spdx-", "spdx license identifier ").lower()) for line in SPDX_LINES}
RULES += tuple((name, (line,)) for line, name in SPDX_LINES.items())
# A rule is not met where this sentence follows its last one: the BSD texts go on with them.
NOT_BEFORE = {"BSD-2-Clause": "bsd-endorse", "proprietary": "bsd-grant"}
# A sentence ends at a stop, exclamation or question mark, colon or semicolon before white space, at
# a line without words, or before a line that starts as a licence does. Other line breaks are white
# space, but a short notice may stand on a line alone.
SENTENCE_END = r"(?<!SPDX-License-Identifier)[.!?:;]+(?=\s|$)|\n[^\w\n]*(?=\n)|\n(?=[^\w\n]*(?:Licensed under|Permission is hereby|Permission to use|Redistribution and use|This program is free|This Source Code Form|This is free and unencumbered|SPDX-License-Identifier))"
LINE_END = r"\n"
# Every sentence above has one of these words, so texts without them are not cut at all.
MARKERS = r"(?i)licen[sc]e|permission|redistribut|unencumbered|rights\W+reserved"
# What comes before the fixed part of a sentence that names the holder.
HOLDER = r"^neither the name of .* (?=nor the names of its contributors)"


def normalised(sentence: Column) -> Column:
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")), HOLDER, "")


def _known(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order; other sentences are searched line by line."""
    table = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])

    def name(sentence: Column) -> Column:
        return F.element_at(table, normalised(sentence))

    candidates = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(MARKERS) | s.rlike(r"(?i)compliance|copyright"))
    found = F.transform(candidates, lambda s: F.coalesce(F.when(name(s).isNotNull(), F.array(name(s))), F.transform(F.split(s, LINE_END), name)))
    return F.filter(F.flatten(found), lambda x: x.isNotNull())


def sentences_of(text: Column) -> Column:
    """Identifiers of a text's known sentences, in order; empty for a null text."""
    return F.coalesce(F.when(text.rlike(MARKERS), _known(text)), F.array().cast("array<string>"))


def licenses_of(sentences: Column) -> Column:
    """Sorted names of the licences whose rule the identifiers meet."""
    line = F.concat(F.lit(";"), F.array_join(sentences, ";"), F.lit(";"))
    ends = {name: f"(?!{after};)" for name, after in NOT_BEFORE.items()}
    met = [F.when(line.rlike(";" + ";(.*;)?".join(rule) + ";" + ends.get(name, "")), F.lit(name)) for name, rule in RULES]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*met))))


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    found = read(spark, tables_dir, "documents").select("doc_id", sentences_of(F.col("text")).alias("sentences"))
    return found.select("doc_id", "sentences", licenses_of(F.col("sentences")).alias("licenses"))
