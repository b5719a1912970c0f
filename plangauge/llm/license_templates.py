"""Templates for the mentions, notices and grants of common licenses, based on their official text.

See ``license_automaton`` for the markup syntax. These are only defaults: ``scan_licenses`` also
accepts custom ``Template`` instances.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A pattern for one ``kind`` of reference to license ``label``, such as a mention or notice."""

    label: str
    kind: str
    markup: str


MENTION = "mention"
NOTICE = "notice"
GRANT = "grant"
IDENTIFIER = "identifier"


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _either(*phrases: str) -> str:
    return f'<<var;match="{"|".join(phrases)}">>'


def _version(major: int, minor: int = 0) -> str:
    return _either(f"version {major}", f"v {major}", f"v{major}", f"{major}") + (
        f".{minor}" if minor else _optional(".0")
    )


_HOLDER = '<<var;name="holder";match=".+">>'
_COPYRIGHT = _optional(f"Copyright {_HOLDER}")
_LICENSE = _either("license", "licence")

_GNU_LICENSES = {
    "gpl-2": ("General", _version(2)),
    "gpl-3": ("General", _version(3)),
    "lgpl-2.1": ("Lesser General", _version(2, 1)),
    "lgpl-3": ("Lesser General", _version(3)),
    "agpl-3": ("Affero General", _version(3)),
}
_GNU_PUBLISHER = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)

# Creative Commons conditions other than attribution, keyed by abbreviation.
_CC_CONDITIONS = {
    "nc": _either("NonCommercial", "Non-Commercial"),
    "sa": _either("ShareAlike", "Share-Alike"),
    "nd": _either("NoDerivatives", "NoDerivs", "No Derivatives"),
}
_CC_LICENSES = (
    "cc-by",
    "cc-by-sa",
    "cc-by-nd",
    "cc-by-nc",
    "cc-by-nc-sa",
    "cc-by-nc-nd",
)
_CC_VERSION = _either("1 0", "2 0", "2 5", "3 0", "4 0")

_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "isc": "ISC",
    "apache-2": "Apache-2.0",
    "mpl-2": "MPL-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "unlicense": "Unlicense",
}

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software
without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice {_optional("(including the next paragraph)")} shall be included in all copies
or substantial portions of the Software."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this
software for any purpose with or without fee is hereby granted, provided that the above copyright
notice and this permission notice appear in all copies."""

_BSD_CLAUSES = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: {_optional("1.")}
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. {_optional("2.")} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = f"""{_optional("3.")} Neither the name of {_HOLDER} nor the names of
{_either("its", "their")} contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED {_optional(f"BY {_HOLDER}")} "AS IS"'

_APACHE = f"""Apache {_optional("Software")} {_LICENSE}, {_version(2)} <<beginOptional>>(the
"License"); you may not use this file except in compliance with the License.<<endOptional>>"""


def _build_cc_markup(label: str) -> str:
    conditions = " ".join(_CC_CONDITIONS[code] for code in label.split("-")[2:])
    return f"Creative Commons Attribution {conditions} {_CC_VERSION} {_optional('International')}"


TEMPLATES = (
    Template("mit", MENTION, "under the MIT License"),
    Template("apache-2", MENTION, "Apache License, Version 2"),
    Template("cc-by-nc", MENTION, "CC BY-NC"),
    Template("mit", GRANT, _MIT),
    Template("isc", GRANT, _ISC),
    Template("bsd-2-clause", GRANT, f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause", GRANT, f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"
    ),
    Template(
        "unlicense",
        GRANT,
        "free and unencumbered software released into the public domain",
    ),
    Template(
        "mit",
        NOTICE,
        f"under {_optional('the terms of')} {_optional('the')} MIT {_LICENSE}",
    ),
    Template("apache-2", NOTICE, _APACHE),
    Template("mpl-2", NOTICE, f"Mozilla Public {_LICENSE}, {_version(2)}"),
    Template("cc0", NOTICE, f"CC0 1.0 {_optional('Universal')}"),
    Template("all-rights-reserved", NOTICE, f"{_COPYRIGHT} All rights reserved."),
    *(
        Template(
            label, NOTICE, f"GNU {name} Public {_LICENSE} {_GNU_PUBLISHER} {version}"
        )
        for label, (name, version) in _GNU_LICENSES.items()
    ),
    *(Template(label, NOTICE, _build_cc_markup(label)) for label in _CC_LICENSES),
    *(Template(label, IDENTIFIER, f"{label} {_CC_VERSION}") for label in _CC_LICENSES),
    *(
        Template(label, IDENTIFIER, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
)
