import random
from pathlib import Path

import pytest

from censario.llm.licenses import RULES, USAGES, scan_licenses
from censario.llm.queries import document_licenses
from tests.llm.corpora import make_edge_case_rows, documents, prose, sample
from tests.support import assert_rows

# The copyright holders in these notices are fictional.
BSD_LICENSE_PREFIX = """/* Copyright (c) 2020, Example Inc.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
AS_IS = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED. */'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software to use it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies of it. "


def test_detects_licenses_from_sentence_sequences(spark):
    expected = {
        BSD_LICENSE_PREFIX + AS_IS: (["BSD-2-Clause"], "permissive"),
        BSD_LICENSE_PREFIX
        + BSD_ENDORSEMENT_CLAUSE
        + AS_IS: (["BSD-3-Clause"], "permissive"),
        BSD_LICENSE_PREFIX
        + " * 3. Use on weekdays only.\n"
        + AS_IS: (["All-Rights-Reserved"], "reserved"),
        "Copyright 2021 Example\n"
        + MIT_GRANT
        + MIT_NOTICE
        + AS_IS: (["MIT"], "permissive"),
        MIT_GRANT + AS_IS: (["MIT-0"], "permissive"),
        AS_IS + "\n\n" + MIT_NOTICE + MIT_GRANT: ([], None),
        "SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": (
            ["Apache-2.0", "MIT"],
            "permissive",
        ),
        "Released under the GNU Lesser General\nPublic Licence, v. 2.1.": (
            ["LGPL-2.1"],
            "copyleft",
        ),
        "Distributed under GPLv2. Distributed under GPLv2.": (["GPL-2.0"], "copyleft"),
        "Available under CC BY-NC-SA 4.0! Released under the MIT license": (
            ["CC-BY-NC-SA", "MIT"],
            "non-commercial",
        ),
        "Shared under Creative Commons Attribution 4.0.": (["CC-BY"], "permissive"),
        "This work is in the public domain.": (["Public-Domain"], "public-domain"),
        "This is not licensed under the MIT License.": ([], None),
        "This work cannot be distributed under the MIT License.": ([], None),
        "This text isn’t licensed under the MIT License.": ([], None),
        "No part of this book is in the public domain.": ([], None),
        "We asked whether it is released under the MIT License.": ([], None),
        "By John T Example, with no warranty, and released under the MIT License.": (
            ["MIT"],
            "permissive",
        ),
        "Released under GPLv3, not under the MIT license.": (["GPL-3.0"], "copyleft"),
        "a heading with no stop\nLicensed under the MIT License; you may not sue us.": (
            ["MIT"],
            "permissive",
        ),
        "If not stated otherwise, this is available under CC BY 4.0.": (
            ["CC-BY"],
            "permissive",
        ),
        "Licensed under the MIT License. Copyright 2020 Example. All rights reserved.": (
            ["MIT"],
            "permissive",
        ),
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nYou may combine it with a work licensed under "
        "version 3 of the GNU Affero General Public License.\n\nEND OF TERMS AND CONDITIONS": (
            ["GPL-3.0"],
            "copyleft",
        ),
        "We compared the MIT license with others.": ([], None),
        prose(1, 50_000)
        + ".\nAll rights reserved.": (["All-Rights-Reserved"], "reserved"),
    }
    actual = (
        scan_licenses(documents(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.usage) for row in actual] == list(expected.values())
    assert actual[3].sentence_ids == ["COPYRIGHT", "MIT_GRANT", "MIT_NOTICE", "AS_IS"]


def test_questions_and_retractions_are_not_license_grants(spark):
    denials = [
        "Is this released under the MIT License? No.",
        "Was the book placed in the\npublic domain?",
        "Claims that it is released under the MIT License are false.",
        "It was distributed under the ISC license, but no longer.",
        "It was published under CC BY 4.0 by mistake.",
        "It was licensed under the MIT License, which has since been revoked.",
        "Copies distributed under the MIT License are not permitted.",
    ]
    grants = {
        "May I copy it? Yes, it is released under the MIT License.": "MIT",
        "Licensed under the MIT License\nAny questions? Write to us.": "MIT",
        "Licensed under CC BY-NC 4.0; commercial use is prohibited.": "CC-BY-NC",
        "Released under GPLv3, and use outside this license is forbidden.": "GPL-3.0",
        "Released under the MIT License, which has never been revoked.": "MIT",
    }
    actual = (
        scan_licenses(documents(spark, list(enumerate([*denials, *grants]))))
        .orderBy("doc_id")
        .collect()
    )
    expected = [([], ["DENIAL"])] * len(denials) + [
        ([name], [f"GRANT:{name}"]) for name in grants.values()
    ]
    assert [(row.licenses, row.sentence_ids) for row in actual] == expected


def test_each_full_license_text_matches_exactly_one_license(spark):
    names = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    names |= {
        name: name
        for name in (
            "Apache-2.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    }
    paths = [Path("/usr/share/common-licenses", name) for name in names]
    if not all(map(Path.exists, paths)):
        pytest.skip("this system does not keep the common licence texts")
    texts = [path.read_text() for path in paths]
    texts += ["\n\n".join(texts), texts[1][:2_000]]
    expected = [
        *([name] for name in names.values()),
        sorted(names.values()),
        ["GPL-3.0"],
    ]
    actual = scan_licenses(documents(spark, list(enumerate(texts))))
    assert_rows(actual.select("doc_id", "licenses"), list(enumerate(expected)))


def reference_match(steps, ids, pos):
    """Match a rule's steps against the sentence IDs starting at `pos`; return the end index, or None if no match."""
    if not steps:
        return pos
    step = steps[0]
    is_match = pos < len(ids) and ids[pos] == steps[0].rstrip("?*")
    branches = [(steps if step.endswith("*") else steps[1:], pos + 1)] * is_match + [
        (steps[1:], pos)
    ] * (step[-1] in "?*.")
    branches += [(steps, pos + 1)] * (step == "..." and pos < len(ids))
    return next(
        (
            end
            for branch in branches
            if (end := reference_match(branch[0], ids, branch[1])) is not None
        ),
        None,
    )


def test_random_sentence_sequences_match_reference(spark):
    sentences = {
        MIT_GRANT.replace("\n", " "): "MIT_GRANT",
        MIT_NOTICE: "MIT_NOTICE",
        "It is provided as is, without warranty. ": "AS_IS",
        "All rights reserved. ": "RESERVED",
        "Copyright 2020 Example. ": "COPYRIGHT",
        "Available under CC BY-NC 4.0. ": "GRANT:CC-BY-NC",
        "It was never released under the MIT License. ": "DENIAL",
        "GNU General Public License Version 2, June 1991. ": "GPL-2.0",
        "End of terms and conditions. ": "TERMS_END",
        "The weather was fine. ": "",
    }
    rng = random.Random(8)
    sequences = [
        rng.choices(list(sentences), k=rng.randint(1, 12)) for _ in range(1_000)
    ]
    expected = []
    for doc_id, sequence in enumerate(sequences):
        ids, matched_rules = [sentences[sentence] for sentence in sequence], []
        known_ids = list(filter(None, ids))
        for rule in RULES:
            for pos in range(len(sequence)):
                if (
                    end := reference_match(rule.sentences.split(), ids, pos)
                ) is not None:
                    ids[pos:end] = [""]
                    matched_rules.append(rule)
        usage = max(
            (rule.usage for rule in matched_rules), key=USAGES.index, default=None
        )
        expected.append(
            (doc_id, sorted({rule.license for rule in matched_rules}), usage, known_ids)
        )
    assert_rows(
        scan_licenses(documents(spark, list(enumerate(map("".join, sequences))))),
        expected,
    )


def test_edge_case_rows_have_no_license_and_plan_has_no_python_udfs(spark):
    actual = scan_licenses(documents(spark, make_edge_case_rows()))
    assert_rows(actual, [(doc_id, [], None, []) for doc_id, _ in make_edge_case_rows()])
    assert "Python" not in actual._jdf.queryExecution().executedPlan().toString()
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_all_license_notices_in_sample(spark, data_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    expected = [
        (doc_id, ",".join(name for name, notice in notices.items() if notice in text))
        for doc_id, text in sample(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        document_licenses(spark, data_dir).select("doc_id", "licenses"), expected
    )
