"""Licence detection by sentence matching, using only built-in Spark functions.

Each text is split into sentences, which are normalised and mapped to the ids of known licence sentences. Ordered
rules then consume sequences of ids (German, Manabe and Inoue, 2010, "A sentence-matching method for
automatic license identification of source code files").
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from censario.functions.sql import listed, literal, literals, record
from censario.llm.frames import select_texts

# Keyword prefilter: sentences with no match count as ordinary text, and texts with no match skip sentence splitting.
CUE_KEYWORDS = (
    *"advertising commons copyright domain exhibit liab licen permi redistribut rights terms under warrant".split(),
    *("cc by", "cc-by", "cc0"),
)

# Patterns for known sentences after normalisation: lower case, with single spaces between alphanumeric tokens.
# The first matching pattern determines the sentence id.
SENTENCES = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_NOTICE": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "ISC_GRANT": "permission to use copy modify and (or )?distribute this software for any purpose with or without fee",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software without",
    "UNLICENSE": "this is free and unencumbered software released into the public domain",
    "AS_IS": r"\b(provided|distributed) .{0,80}\bas is\b|distributed in the hope that it will be useful",
    "NO_LIABILITY": "in no event shall .{0,80}be liable",
}
# Headings and closing sentences of full licence texts.
LICENSE_MARKERS = {
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "LGPL-2.1": "gnu lesser general public license version 2 1 february 1999",
    "GFDL-1.3": "gnu free documentation license version 1 3 3 november 2008",
    "GFDL-1.2": "gnu free documentation license version 1 2 november 2002",
    "MPL-2.0": "mozilla public license version 2 0",
    "MPL-1.1": "mozilla public license version 1 1",
    "VERBATIM": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "TERMS_END": "end of terms and conditions",
    "LGPL_END": "permanent authorization for you to choose that version for the library",
    "GFDL_END": "to permit their use in free software",
    "MPL-2.0_END": "this source code form is incompatible with secondary licenses as defined by",
    "MPL-1.1_END": "you should use the text of this exhibit a rather than",
}
# Copyright notices. These apply only if the sentence does not also grant a licence.
NOTICE_PATTERNS = {
    "RESERVED": r"\ball rights reserved\b",
    "COPYRIGHT": r"^copyright (c |\d{4})",
}
# Distinguishes a sentence that grants a licence from one that only mentions it.
GRANT_PATTERN = (
    r"\b(licensed|released|distributed|available|published|provided|shared|modify it|to you) under\b"
    r"|\b(governed|covered) by\b|\bsubject to the terms\b|^(spdx )?license |^(cc by|cc0)\b|^apache license version"
)
PUBLIC_DOMAIN_PATTERN = (
    r"\b(is in|released into|dedicated to|placed in(to)?) the public domain"
)
# Grants that follow a negation or hedge are ignored. Normalisation has already turned "isn't" into "isn t".
NEGATION_PATTERN = (
    r"\b(?<!\bif |\bor )(not(?! only| limited)|no(?! warrant| guarantee| charge| cost)|none|nothing|nobody|never"
    r"|neither|nor|cannot|(is|are|was|were|has|have|had|do|does|did|ca|could|wo|would|sha|should|must|ai)n t"
    r"|refuse[sd]?|forbid(s|den)?|prohibit(s|ed)?|false|untrue|rather than|instead of"
    r"|wish|would|might|(whether|wonder if|asked if)(?! or not))\b"
)
# Sentence endings that retract every grant in the sentence.
RETRACTION_PATTERN = (
    r"\b((is|are|was|were|(has|have|had)( since)? been)( now| later| simply)? "
    r"(false|untrue|incorrect|wrong|mistaken|not (true|correct|the case)|a mistake|an error"
    r"|revoked|withdrawn|rescinded)|by mistake|in error|no longer( is)?|not any ?more"
    r"|(?<!\bthis |\bthe |\bthat |\ba )license (is|are) (not (allowed|permitted)|prohibited|forbidden))$"
)


def _creative_commons_pattern(terms: str = "") -> str:
    modifiers = "nc|sa|nd|non ?commercial|share ?alike|no ?deriv"
    return rf"(cc by|creative commons attribution){terms}(?! ({modifiers}))"


_GPL = r"(?<!lesser |library |affero )(general public license|gpl)"
_LGPL = "((lesser|library) general public license|lgpl)"
_VERSION = "( as published by the free software foundation)?( either)? ?(version |v ?)?"
_NC = " (nc|non ?commercial)"
_SA = " (sa|share ?alike)"
_ND = " (nd|no ?deriv[a-z]*)"

# Ordered from least to most restrictive.
USAGES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)
# Licences recognised in a grant sentence, as SPDX identifier -> (pattern, usage).
LICENSE_NAMES = {
    "AGPL-3.0": (f"(affero general public license|agpl)({_VERSION}3)?", "copyleft"),
    "LGPL-3.0": (f"{_LGPL}{_VERSION}3", "copyleft"),
    "LGPL-2.1": (f"{_LGPL}{_VERSION}2 1", "copyleft"),
    "LGPL": (f"{_LGPL}(?!( lgpl)?{_VERSION}(3|2 1))", "copyleft"),
    "GPL-3.0": (f"{_GPL}{_VERSION}3", "copyleft"),
    "GPL-2.0": (f"{_GPL}{_VERSION}2", "copyleft"),
    "GPL": (f"{_GPL}(?!( gpl)?{_VERSION}[23])", "copyleft"),
    "GFDL-1.3": (f"(free documentation license|gfdl){_VERSION}1 3", "copyleft"),
    "GFDL-1.2": (f"(free documentation license|gfdl){_VERSION}1 2", "copyleft"),
    "MPL-1.1": (f"(mozilla public license|mpl){_VERSION}1 1", "copyleft"),
    "MPL-2.0": (f"(mozilla public license|mpl){_VERSION}2", "copyleft"),
    "Apache-2.0": (f"apache( software)?( license)?{_VERSION}2", "permissive"),
    "BSD-3-Clause": ("bsd 3 clause|3 clause bsd|(new|modified) bsd", "permissive"),
    "BSD-2-Clause": ("bsd 2 clause|2 clause bsd|simplified bsd", "permissive"),
    "MIT": ("mit(?= license| or | and |$)", "permissive"),
    "ISC": ("isc(?= license| or | and |$)", "permissive"),
    "CC-BY-NC-ND": (_creative_commons_pattern(_NC + _ND), "non-commercial"),
    "CC-BY-NC-SA": (_creative_commons_pattern(_NC + _SA), "non-commercial"),
    "CC-BY-NC": (_creative_commons_pattern(_NC), "non-commercial"),
    "CC-BY-ND": (_creative_commons_pattern(_ND), "no-derivatives"),
    "CC-BY-SA": (_creative_commons_pattern(_SA), "copyleft"),
    "CC-BY": (_creative_commons_pattern(), "permissive"),
    "CC0-1.0": ("cc0|creative commons zero", "public-domain"),
}

# Sentence boundaries in lower-cased text: closing punctuation except after an abbreviation, the colon before a list of
# conditions, a line with no letters or digits, and either end of a copyright or SPDX line. Question marks are kept.
_SENTENCE_END = (
    r"[.!](?<!\bv\.|\bver\.|\binc\.|\bltd\.|\bcorp\.)\s|\s(?<=\?\s)|(?<=are met|conditions):|\n[^\p{L}\p{N}\n]*+\n"
    r"|\n(?=[^\p{L}\p{N}\n]*+(copyright [(\d©]|spdx-))"
)
_HEADER_LINE = r"(?m)^([^\p{L}\p{N}\n]*+(copyright [(\d©]|spdx-).*)"
# Matched before lower-casing: the start of a notice line, split off so that negations above it do not apply.
_NOTICE_START = r"\n(?=[^\p{L}\p{N}\n]*+(Licensed|Released|Distributed|This) )"
_LAST_LINE = r"substring_index(sentence, '\n', -1)"


@dataclass(frozen=True)
class LicenseRule:
    """A licence, its usage category and the ordered sentence ids that identify it.

    In ``sentences``, a ``?`` suffix means optional, a ``*`` suffix means zero or more, and ``...`` matches anything.
    """

    license: str
    usage: str
    sentences: str

    def pattern(self) -> str:
        """Return the rule as a regular expression over angle-bracketed sentence ids."""
        quantifiers = {"?": "?", "*": "*+"}
        return "".join(
            (
                ".*?"
                if token == "..."
                else f"(?:<\\Q{token.rstrip('?*')}\\E>){quantifiers.get(token[-1], '')}"
            )
            for token in self.sentences.split()
        )


def _build_rule_with_notices(license: str, usage: str, sentences: str) -> LicenseRule:
    return LicenseRule(
        license,
        usage,
        f"RESERVED? COPYRIGHT* {sentences} NO_LIABILITY? COPYRIGHT* RESERVED?",
    )


_BSD = "BSD_GRANT BSD_SOURCE BSD_BINARY"
_LAST_SENTENCES = {
    **dict.fromkeys(("GPL-3.0", "GPL-2.0", "AGPL-3.0", "LGPL-2.1"), "TERMS_END"),
    **{"LGPL-3.0": "LGPL_END", "GFDL-1.3": "GFDL_END", "GFDL-1.2": "GFDL_END"},
    **{"MPL-2.0": "MPL-2.0_END", "MPL-1.1": "MPL-1.1_END"},
}
# Each rule consumes the sentences it matches, so licences mentioned inside a full licence text are not reported, nor
# is "all rights reserved" next to a grant. A truncated licence text is still detected by its opening sentences.
RULES = (
    *(
        LicenseRule(name, "copyleft", f"{name} ... {end_marker}")
        for name, end_marker in _LAST_SENTENCES.items()
    ),
    *(
        LicenseRule(name, "copyleft", f"{name} COPYRIGHT* VERBATIM")
        for name in _LAST_SENTENCES
        if "MPL" not in name
    ),
    _build_rule_with_notices(
        "BSD-4-Clause", "permissive", f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT AS_IS"
    ),
    _build_rule_with_notices(
        "BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT AS_IS"
    ),
    _build_rule_with_notices("BSD-2-Clause", "permissive", f"{_BSD} AS_IS"),
    _build_rule_with_notices("MIT", "permissive", "MIT_GRANT MIT_NOTICE AS_IS"),
    _build_rule_with_notices("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    _build_rule_with_notices("ISC", "permissive", "ISC_GRANT AS_IS"),
    LicenseRule("Unlicense", "public-domain", "UNLICENSE"),
    *(
        _build_rule_with_notices(name, usage, f"GRANT:{name}")
        for name, (_, usage) in LICENSE_NAMES.items()
    ),
    LicenseRule("Public-Domain", "public-domain", "PUBLIC_DOMAIN"),
    LicenseRule("All-Rights-Reserved", "reserved", "RESERVED"),
)


def scan_licenses(docs: DataFrame, rules: Iterable[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, their most restrictive ``usage`` and ``sentence_ids`` per document.

    ``sentence_ids`` lists the recognised sentences in order. If they match no rule, as in a licence with an added
    clause, ``licenses`` is empty and the ids show what to review. A sentence that negates, retracts or only asks
    about a licence is tagged ``DENIAL`` and grants nothing. Licences that are only mentioned inside a full licence
    text are ignored.

    There is one output row per input row, regardless of id, so empty input gives empty output. Null or empty text
    has no licences and a null usage. Texts are never truncated, and licences are deduplicated per row. Other columns
    are ignored.
    """
    delimited_text = f"regexp_replace(text, {literal(_HEADER_LINE)}, '$1 . ')"
    words = rf"trim(regexp_replace(replace(sentence, 'licenc', 'licens'), {literal(r'[^\p{L}\p{N}]+')}, ' '))"
    # Check only the last line, so that an unrelated question below a notice with no full stop does not negate it.
    is_license_question = f"endswith(sentence, '?') AND ({_has_cue(_LAST_LINE)})"
    normalised = f"concat(if({is_license_question}, 'whether ', ''), {words})"
    sentences = f"transform(split({delimited_text}, {literal(_SENTENCE_END)}), sentence -> {normalised})"
    # Drop list markers such as "1." and "a.", which are split off as separate sentences.
    sentence_ids = f"transform(filter({sentences}, sentence -> length(sentence) > 2), sentence -> {_sentence_id_expr()})"
    rule_structs = listed(
        record(
            {
                "license": literal(rule.license),
                "rank": USAGES.index(rule.usage),
                "pattern": literal(rule.pattern()),
            }
        )
        for rule in rules
    )
    initial_state = record(
        {
            "rest": "sequence",
            "licenses": "CAST(array() AS array<string>)",
            "rank": "int(NULL)",
        }
    )
    next_state = record(
        {
            "rest": "regexp_replace(found.rest, rule.pattern, '<>')",
            "licenses": "array_union(found.licenses, array(rule.license))",
            "rank": "greatest(found.rank, rule.rank)",
        }
    )
    apply_rule = (
        f"(found, rule) -> if(found.rest RLIKE rule.pattern, {next_state}, found)"
    )
    return (
        select_texts(docs)
        .selectExpr(
            "doc_id",
            f"lower(regexp_replace(text, {literal(_NOTICE_START)}, ' .\\n')) AS text",
        )
        .selectExpr(
            "doc_id",
            f"if({_has_cue('text')}, array_join({sentence_ids}, ''), '') AS sequence",
        )
        .selectExpr(
            "*",
            f"aggregate(if(sequence = '', array(), array({rule_structs})), {initial_state}, {apply_rule}) AS found",
        )
        .selectExpr(
            "doc_id",
            "sort_array(found.licenses) AS licenses",
            f"get(array({literals(USAGES)}), found.rank) AS usage",
            "regexp_extract_all(sequence, '<([^>]+)>') AS sentence_ids",
        )
    )


def _has_cue(text_expr: str) -> str:
    return " OR ".join(
        f"contains({text_expr}, {literal(keyword)})" for keyword in CUE_KEYWORDS
    )


def _sentence_id_expr() -> str:
    """Build the SQL that maps ``sentence`` to a bracketed id: one per licence in a grant, ``<>`` for ordinary text."""

    def build_when_clauses(patterns: dict[str, str]) -> str:
        return " ".join(
            f"WHEN sentence RLIKE {literal(pattern)} THEN '<{name}>'"
            for name, pattern in patterns.items()
        )

    def build_grant_expr(text_expr: str) -> str:
        grant_ids = listed(
            f"if({text_expr} RLIKE {literal(rf'\b({pattern})\b')}, '<GRANT:{name}>', '')"
            for name, (pattern, _) in LICENSE_NAMES.items()
        )
        return (
            f"CASE WHEN {text_expr} RLIKE {literal(PUBLIC_DOMAIN_PATTERN)} THEN '<PUBLIC_DOMAIN>' "
            f"WHEN {text_expr} RLIKE {literal(GRANT_PATTERN)} THEN nullif(concat({grant_ids}), '') END"
        )

    # Match grants before the first negation and in the full sentence. A match in only the latter is a denial.
    affirmative_prefix = f"if(sentence RLIKE {literal(RETRACTION_PATTERN)}, '', trim(split(sentence, {literal(NEGATION_PATTERN)}, 2)[0]))"
    grant_matches = f"transform(array({affirmative_prefix}, sentence), words -> {build_grant_expr('words')})"
    grant_or_denial = f"transform(array({grant_matches}), read -> coalesce(read[0], if(read[1] IS NULL, NULL, '<DENIAL>')))[0]"
    return (
        f"coalesce(CASE WHEN NOT ({_has_cue('sentence')}) THEN '<>' {build_when_clauses(SENTENCES)} END, {grant_or_denial}, "
        f"CASE {build_when_clauses(LICENSE_MARKERS | NOTICE_PATTERNS)} ELSE '<>' END)"
    )
