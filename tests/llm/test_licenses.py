"""Licences by their standard texts, as they stand at the head of files."""

from eventlens.llm import licenses
from pyspark.sql import functions as F

GPL = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
APACHE = """ * Copyright 2020 A. Holder
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at"""
BSD_2 = """Copyright (c) 2020, A. Holder
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
LGPL = GPL.replace("program", "library").replace("GNU General", "GNU Lesser General")
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software."""


def test_standard_texts(spark):
    cases = [
        (GPL.format(":", ",", 3), ["GPL-3.0"]),
        (GPL.format(";", ";", 2), ["GPL-2.0"]),
        ("Copyright (C) 2020 A. Holder\n" + GPL.format(";", ";", 2), ["GPL-2.0"]),
        (APACHE, ["Apache-2.0"]),
        (LGPL.format(";", ";", "2.1"), ["LGPL-2.1"]),
        (LGPL.format(":", ",", 3), ["LGPL-3.0"]),
        (GPL.replace("GNU General", "GNU Affero General").format(":", ",", 3), ["AGPL-3.0"]),
        (MPL, ["MPL-2.0"]),
        ("A tool\n" + UNLICENSE, ["Unlicense"]),
        ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        ("/* Copyright A. Holder\n * SPDX-License-Identifier: GPL-2.0-or-later */\nint main;", ["GPL-2.0"]),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("SPDX-License-Identifier: unheard-of", []),
        (BSD_2, ["BSD-2-Clause"]),
        (BSD_3.format("the copyright holder"), ["BSD-3-Clause"]),
        (BSD_3.format("Holder Inc."), ["BSD-3-Clause"]),
        ("Title\nLicensed under CC BY 4.0.\nText. All rights reserved.", ["CC-BY-4.0", "proprietary"]),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string")
    found = dict(rows.select("i", licenses.licenses_of(licenses.sentences_of(F.col("text")))).collect())
    assert [found[i] for i in range(len(cases))] == [names for _, names in cases]
