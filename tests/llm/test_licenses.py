"""Test license detection. The notices quote public licenses; copyright holders and surrounding text are synthetic."""

from collections import Counter

from tests.llm.support import EDGE_CASE_TEXTS, to_row_multiset, generate_text, table
from tests.support import read_table_rows, rows
from trisketch.llm import queries
from trisketch.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2020 Example Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT = """ * 3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software. */"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GNU = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation; either version {} of the License, or (at your
# option) any later version."""

NOTICES = [
    (BSD, ["BSD-2-Clause"]),
    (BSD + NO_ENDORSEMENT, ["BSD-3-Clause"]),
    (f"{MIT_GRANT} {MIT_NOTICE}", ["MIT"]),
    (f"{MIT_NOTICE} {MIT_GRANT}", []),
    (f"{MIT_GRANT} Something else entirely. {MIT_NOTICE}", []),
    (GNU.format("", 2), ["GPL-2.0-or-later"]),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1"]),
    ("Released under the GPLv3.", ["GPL-3.0"]),
    ("Distributed under the GNU GPL.", ["GPL"]),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
    (
        "TEXT IS AVAILABLE UNDER THE CREATIVE COMMONS ATTRIBUTION-SHAREALIKE 3.0 LICENCE!",
        ["CC-BY-SA-3.0"],
    ),
    (
        "Licensed under CC BY-NC 4.0\nReleased under the MIT Licence",
        ["CC-BY-NC-4.0", "MIT"],
    ),
    (
        "Copyright 2021 Example Holder. All rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
    ),
    ("This file is not licensed under the MIT License.", []),
    ("They studied at MIT, and wrote about the GPL and Apache helicopters.", []),
]


def test_detects_licenses_in_notices(spark):
    detected = scan_licenses(
        table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(NOTICES)])
    )
    assert [
        licenses for _, licenses in rows(detected.select("doc_id", "licenses"))
    ] == [expected for _, expected in NOTICES]


def test_handles_edge_case_rows_and_empty_input(spark):
    notice = "Released under the MIT License."
    cases = [
        *((row, ((), (), 0)) for row in enumerate(EDGE_CASE_TEXTS)),
        *[((20, f"{notice} {notice}"), (("MIT",), ("MIT", "MIT"), 0))] * 2,
        ((None, "Use requires a licence from the owner."), ((), (), 1)),
        (
            (
                21,
                f"{generate_text(9, 0)}. " * 30_000
                + generate_text(50_000, 1)
                + "\n"
                + notice,
            ),
            (("MIT",), ("MIT",), 0),
        ),
    ]
    detected = scan_licenses(table(spark, [row for row, _ in cases]))
    assert to_row_multiset(detected) == Counter(
        (row[0], *expected) for row, expected in cases
    )
    assert not to_row_multiset(scan_licenses(table(spark, [])))


def test_document_licenses_query(spark, medium_archive):
    notice_by_license = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    docs = read_table_rows(medium_archive, "documents")
    expected = [
        (doc_id, [name for name, notice in notice_by_license.items() if notice in text])
        for doc_id, text, *_ in docs
    ]
    assert rows(
        queries.document_licenses(spark, medium_archive).select("doc_id", "licenses")
    ) == sorted(expected)
