"""The names and standard notices of widely used licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text of at least two words that identifies a license. If ``verbatim`` is set, every word must match."""

    label: str
    text: str
    verbatim: bool = False


COMMON_NAMES = (
    Template("gpl", "GNU General Public License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("cc-by", "CC BY", verbatim=True),
    Template("mit", "MIT License", verbatim=True),
)

OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License", verbatim=True),
    Template("lgpl", "GNU Lesser General Public License", verbatim=True),
    Template("gfdl", "GNU Free Documentation License", verbatim=True),
    Template("mpl", "Mozilla Public License", verbatim=True),
    Template("epl", "Eclipse Public License", verbatim=True),
    Template("bsd", "BSD License", verbatim=True),
    Template("cc-by", "Creative Commons Attribution", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", verbatim=True),
    Template("cc0", "CC0 1.0", verbatim=True),
    Template("all-rights-reserved", "All rights reserved", verbatim=True),
    *(
        Template(label, f"SPDX-License-Identifier: {label}", verbatim=True)
        for label in (
            "agpl",
            "apache",
            "bsd",
            "epl",
            "gpl",
            "isc",
            "lgpl",
            "mit",
            "mpl",
            "unlicense",
        )
    ),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
    {} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
    later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# Standard notices that each license asks authors to include in their work.
NOTICES = (
    Template("gpl", _GNU_NOTICE.format("GNU General Public License")),
    Template("lgpl", _GNU_NOTICE.format("GNU Lesser General Public License")),
    Template("agpl", _GNU_NOTICE.format("GNU Affero General Public License")),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = (*COMMON_NAMES, *OTHER_NAMES, *NOTICES)
