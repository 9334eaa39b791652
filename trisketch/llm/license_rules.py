"""Sentence patterns and matching rules for licence detection.

Sentence patterns are matched against normalised sentences: lowercase words and numbers separated by single
spaces, using the spelling "license". Each sentence gets the identifier of the first matching pattern. Rules
are patterns over a document's sequence of identifiers. They are applied in order and consume their matches,
so a longer licence takes precedence over any shorter ones it contains. Licence names are SPDX identifiers.
"""

_GRANT = (
    r"(?:(?:licensed|released|distributed|published|provided|available|offered|shared|modify it|redistribute it)"
    r"(?: \w+){0,3}? under|(?:governed|covered) by|subject to|spdx license identifier|^license)(?: \w+){0,6}? "
)


def _version_pattern(version: str) -> str:
    major, _, minor = version.partition(".")
    digits = rf"{major}(?: 0)?(?! [1-9]\b)" if minor == "0" else f"{major} {minor}"
    return rf"(?: license)?(?:(?: [a-z]+){{0,12}}? version | ?v ?| ){digits}"


# Licences that a grant can reference, as (identifier, name pattern, versions). Longer names come first.
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = "(?:sa|share ?alike)"
_NAMED_LICENSES = [
    ("AGPL", "(?:affero general public license|agpl)", ["3.0"]),
    (
        "LGPL",
        "(?:(?:lesser|library) general public license|lgpl)",
        ["2.1", "2.0", "3.0"],
    ),
    ("GFDL", "(?:free documentation license|gfdl)", ["1.2", "1.3"]),
    (
        "GPL",
        "(?:(?<!affero |lesser |library )general public license|gpl)",
        ["2.0", "3.0"],
    ),
    ("Apache", "apache(?: software)?", ["1.1", "2.0"]),
    ("MPL", "(?:mozilla public license|mpl)", ["1.1", "2.0"]),
    ("EPL", "(?:eclipse public license|epl)", ["1.0", "2.0"]),
    ("CC-BY-NC-ND", f"{_CC} {_NC} {_ND}", ["3.0", "4.0"]),
    ("CC-BY-NC-SA", f"{_CC} {_NC} {_SA}", ["3.0", "4.0"]),
    ("CC-BY-NC", f"{_CC} {_NC}", ["3.0", "4.0"]),
    ("CC-BY-ND", f"{_CC} {_ND}", ["3.0", "4.0"]),
    ("CC-BY-SA", f"{_CC} {_SA}", ["3.0", "4.0"]),
    ("CC-BY", _CC, ["3.0", "4.0"]),
    ("CC0-1.0", "(?:cc0|creative commons zero)", []),
    ("BSD-3-Clause", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)", []),
    ("BSD-2-Clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", []),
    ("BSL-1.0", "boost software license", []),
    ("MIT", "mit(?= license| style| or |$)", []),
    ("ISC", "isc", []),
    ("Unlicense", "unlicense", []),
    ("Zlib", "zlib", []),
]
_GRANTS = {
    f"{family}-{version}" if version else family: _GRANT
    + name_pattern
    + (_version_pattern(version) if version else "")
    for family, name_pattern, versions in _NAMED_LICENSES
    for version in (*versions, None)
}

# Sentence patterns keyed by identifier: wording from the licence texts first, then the grants.
SENTENCES = {
    "denial": r"(?:not|never|no longer|isn t) (?:be |been )?(?:licensed|released|distributed|available) under",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "GPL-2.0-or-later": _GRANTS["GPL-2.0"] + " (?:.* )?(?:any later version|or later)",
    "GPL-3.0-or-later": _GRANTS["GPL-3.0"] + " (?:.* )?(?:any later version|or later)",
    **_GRANTS,
    "apache_terms": "you may not use this file except in compliance with the license|obtain a copy of the license at"
    "|distributed under the license is distributed on an as is basis|see the license for the specific language",
    "gnu_terms": "you should have received a copy of the gnu|general public license for more details",
    "warranty": "software is provided (?:by .* )?as is",
    "public_domain": "(?:dedicated|released|placed) (?:in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
    "copyright": r"^copyright (?:c )?\d{4}",
}

# Rules as (licence, pattern). Identifiers are written as <identifier>; "." stands for a run of other sentences.
_BSD = "<bsd_grant><bsd_source><bsd_binary>"
RULES = [
    ("BSD-4-Clause", rf"{_BSD}<bsd_advertising>\.?<bsd_endorsement>"),
    ("BSD-3-Clause", f"{_BSD}<bsd_endorsement>"),
    ("BSD-2-Clause", _BSD),
    ("MIT", "<mit_grant><mit_notice>"),
    ("MIT-0", "<mit_grant><warranty>"),
    ("ISC", "<isc_grant>"),
    ("Zlib", "<zlib_grant><zlib_origin>"),
    ("Unlicense", "<unencumbered>"),
    *(
        (name, f"<{name}>")
        for name in ("GPL-2.0-or-later", "GPL-3.0-or-later", *_GRANTS)
    ),
    ("LicenseRef-Public-Domain", "<public_domain>"),
    ("LicenseRef-All-Rights-Reserved", "<rights_reserved>"),
]

# Copyright lines often end in "All rights reserved". Directly before a licence, both count as part of it.
PREAMBLE = "(?:<copyright><rights_reserved>)?"

# Prefilter keywords: every known sentence contains at least one of these word stems.
KEYWORDS = """advertis availab copyright covered distribut domain endorse governed licen misrepresent modify offered
    permission provided published received released reserved shared subject""".split()
