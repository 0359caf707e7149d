"""Text templates for common licences and the notices that reference them."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a licence. ``license`` is its SPDX identifier and ``terms`` is its usage category."""

    license: str
    terms: str
    text: str


# Full names of the Creative Commons licence conditions, keyed by abbreviation.
_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _creative_commons_names(conditions: str) -> list[str]:
    """Return the short and full names of the Creative Commons licence with the given conditions."""
    expanded = "-".join(_CONDITIONS[condition] for condition in conditions.split("-"))
    return [
        f"CC {conditions} 4.0",
        f"a Creative Commons {expanded} 4.0 International License",
    ]


# Maps each SPDX identifier to its usage category and the names used for it in notices.
_NAMES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "BSL-1.0": ("permissive", ["the Boost Software License, Version 1.0"]),
    "CC0-1.0": ("public_domain", ["CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", []),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "EPL-2.0": ("copyleft", ["the Eclipse Public License 2.0"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC-BY-4.0": ("permissive", _creative_commons_names("BY")),
    "CC-BY-SA-4.0": ("copyleft", _creative_commons_names("BY-SA")),
    "CC-BY-ND-4.0": ("no_derivatives", _creative_commons_names("BY-ND")),
    "CC-BY-NC-4.0": ("non_commercial", _creative_commons_names("BY-NC")),
    "CC-BY-NC-SA-4.0": ("non_commercial", _creative_commons_names("BY-NC-SA")),
    "CC-BY-NC-ND-4.0": ("non_commercial", _creative_commons_names("BY-NC-ND")),
    "LicenseRef-Proprietary": ("proprietary", []),
}
_NOTICES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
]

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

# Licence grants and standard headers, excluding the warranty disclaimers that many licences share.
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT}\n{_BSD_ENDORSEMENT}",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GPL_HEADER.format(2),
    "GPL-3.0": _GPL_HEADER.format(3),
    "LicenseRef-Proprietary": "All rights reserved.",
}

TEMPLATES = (
    *(
        Template(spdx_id, _NAMES[spdx_id][0], text)
        for spdx_id, text in _LICENSE_TEXTS.items()
    ),
    *(
        Template(spdx_id, terms, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, (terms, _) in _NAMES.items()
    ),
    *(
        Template(spdx_id, terms, notice.format(alias))
        for spdx_id, (terms, aliases) in _NAMES.items()
        for alias in aliases
        for notice in _NOTICES
    ),
)
