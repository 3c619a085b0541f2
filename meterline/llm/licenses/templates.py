"""Text templates for common licenses and license notices, labeled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license template. Matches must contain the ``required`` words to rule out similar ones."""

    license: str
    wording: str
    required: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_NOTICE = """you can redistribute it and/or modify it under the terms of the GNU {name} Public
License as published by the Free Software Foundation, either version {version} of the License"""
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = (
    Template("MIT", _MIT, "sublicense"),
    Template("MIT", "under the MIT License", "MIT License"),
    Template("ISC", _ISC, "fee"),
    Template("ISC", "under the ISC License", "ISC License"),
    Template("BSD-2-Clause", _BSD_2, "redistributions"),
    Template("BSD-2-Clause", "under the BSD 2-Clause License", "BSD 2"),
    Template("BSD-3-Clause", _BSD_3, "endorse"),
    Template("BSD-3-Clause", "under the BSD 3-Clause License", "BSD 3"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("Apache-2.0", "under the Apache License, Version 2.0", "Apache 2"),
    Template(
        "MPL-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla 2",
    ),
    Template("MPL-2.0", "under the Mozilla Public License 2.0", "Mozilla 2"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template("CC0-1.0", "under CC0 1.0", "CC0"),
    Template(ALL_RIGHTS_RESERVED, "All rights reserved", "reserved"),
    *(
        Template(
            spdx_id, wording.format(name=name, version=version), f"{name} {version}"
        )
        for spdx_id, name, version in _GNU_LICENSES
        for wording in (
            _GNU_NOTICE,
            "under the GNU {name} Public License, version {version}",
        )
    ),
    *(
        Template(
            f"CC-{code}-{version}",
            f"under {prefix} {terms} {version}",
            f"{terms} {version}",
        )
        for code, name in _CREATIVE_COMMONS_TERMS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for prefix, terms in (("CC", code), ("a Creative Commons", name))
    ),
)
