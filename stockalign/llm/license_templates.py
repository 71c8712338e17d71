"""Text templates for common licenses and license notices.

``[...]`` marks an optional region and may be nested. ``{name:N}`` marks a placeholder that matches
any one to N words, and ``{name:N:pattern}`` also requires each word to match the regular
expression. All other text is required. Matching ignores case and punctuation.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A named license template and the label assigned to texts that match it."""

    name: str
    label: str
    markup: str


# Phrases that indicate a license, or the lack of one, anywhere in a text.
KEY_PHRASES = (
    Template("cc-by phrase", "cc-by", "CC BY"),
    Template("gpl phrase", "gpl", "General Public License"),
    Template("reserved phrase", "reserved", "All rights reserved"),
)

_LICENSED_UNDER = "{verb:1:licen[cs]ed|released|distributed|available|published} under [the terms of] [{article:1:the|an?}]"
_LICENSE = "{license:1:licen[cs]e}"
_VERSION = r"[version] {version:2:v?\d+}"

_BSD_PREAMBLE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: [{bullet:1}] Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. [{bullet:1}] Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

NOTICES = (
    Template("mit notice", "mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template(
        "apache notice",
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache [Software] [{_LICENSE}] [Version] {{major:1:v?2}}.0",
    ),
    Template(
        "mpl notice",
        "mpl-2.0",
        f"Mozilla Public {_LICENSE}, [{{version:1:v|version}}] 2.0",
    ),
    *(
        Template(
            f"{family}-{version} notice",
            f"{family}-{version}",
            f"""GNU {qualifier} General Public {_LICENSE} [as published by the Free Software Foundation,] [either]
            [version] {{number:1:v?{version}}}""",
        )
        for family, qualifier, versions in (
            ("gpl", "", "23"),
            ("lgpl", "Lesser", "23"),
            ("agpl", "Affero", "3"),
        )
        for version in versions
    ),
    *(
        Template(
            f"cc-by-{variant} {form}",
            f"cc-by-{variant}",
            f"[{_LICENSED_UNDER}] {phrase} [{_VERSION}]",
        )
        for variant, variant_name in (
            ("sa", "ShareAlike"),
            ("nd", "NoDerivatives"),
            ("nc", "NonCommercial"),
            ("nc-sa", "NonCommercial-ShareAlike"),
            ("nc-nd", "NonCommercial-NoDerivatives"),
        )
        for form, phrase in (
            ("code", f"CC BY-{variant}"),
            ("name", f"Creative Commons Attribution-{variant_name}"),
        )
    ),
    Template(
        "cc-by name",
        "cc-by",
        f"[{_LICENSED_UNDER}] Creative Commons Attribution {_VERSION}",
    ),
    Template(
        "cc0 notice",
        "cc0",
        f"[{_LICENSED_UNDER}] [Creative Commons] CC0 1.0 [Universal] [Public Domain Dedication]",
    ),
)

# Grant clauses of short licenses, which are usually quoted in full.
GRANTS = (
    Template(
        "mit grant",
        "mit",
        """[Copyright {holder:12}] Permission is hereby granted, free of charge, to any person obtaining a copy of this
        {work:3} and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice [(including the next paragraph)]
        shall be included in all copies or substantial portions of the Software.""",
    ),
    Template(
        "bsd-2-clause grant",
        "bsd-2-clause",
        _BSD_PREAMBLE + ' THIS SOFTWARE IS PROVIDED [BY {holder:12}] "AS IS"',
    ),
    Template(
        "bsd-3-clause grant",
        "bsd-3-clause",
        _BSD_PREAMBLE
        + """ [{bullet:1}] Neither the name of {holder:12} nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "isc grant",
        "isc",
        """[Copyright {holder:12}] Permission to use, copy, modify, and[/or] distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies.""",
    ),
    Template(
        "unlicense grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*KEY_PHRASES, *NOTICES, *GRANTS)
