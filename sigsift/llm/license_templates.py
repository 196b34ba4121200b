"""Text templates for license detection. Braces mark key phrases, which must match word for word."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. Matching ignores case and punctuation in ``text``."""

    name: str
    label: str
    text: str


# The three license phrases whose individual occurrences are counted in reports.
CORE_PHRASES = (
    Template("mit-phrase", "mit", "{under the MIT License}"),
    Template("apache-2-phrase", "apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc-phrase", "cc-by-nc", "{CC BY-NC}"),
)

# Short references to a license by name, URL or SPDX identifier.
REFERENCES = (
    Template("mit-spdx", "mit", "{SPDX-License-Identifier: MIT}"),
    Template("apache-2-spdx", "apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    Template("apache-2-address", "apache-2", "{apache.org/licenses/LICENSE-2.0}"),
    Template("bsd-2-spdx", "bsd-2", "{SPDX-License-Identifier: BSD-2-Clause}"),
    Template("bsd-3-spdx", "bsd-3", "{SPDX-License-Identifier: BSD-3-Clause}"),
    Template("gpl-2-spdx", "gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    Template("gpl-3-spdx", "gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    Template("gpl-2-name", "gpl-2", "{GNU General Public License, version 2}"),
    Template("gpl-3-name", "gpl-3", "{GNU General Public License, version 3}"),
    Template("lgpl-name", "lgpl", "{GNU Lesser General Public License}"),
    Template("agpl-name", "agpl", "{GNU Affero General Public License}"),
    Template("mpl-2-name", "mpl-2", "{Mozilla Public License, Version 2.0}"),
    Template("cc-by-short", "cc-by", "{CC BY 4.0}"),
    Template("cc-by-name", "cc-by", "{Creative Commons Attribution 4.0}"),
    Template("cc-by-sa-short", "cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa-name", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc-by-nd-short", "cc-by-nd", "{CC BY-ND}"),
    Template(
        "cc-by-nc-name", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    Template("cc0-name", "cc0", "{CC0 1.0}"),
    Template("reserved", "all-rights-reserved", "{All rights reserved}"),
)

_BSD_CONDITIONS = """
    {Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. {Redistributions in binary form must reproduce} the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided
"""
_GPL_GRANT = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {GNU General Public License} as published by the Free Software Foundation, either
"""

# The standard notices that each license asks authors to include.
NOTICES = (
    Template(
        "mit-notice",
        "mit",
        """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software {without restriction}, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so""",
    ),
    Template(
        "apache-2-notice",
        "apache-2",
        """Licensed {under the Apache License}, Version 2.0 (the "License"); you may not use this file {except in
        compliance with the License}. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd-2-notice",
        "bsd-2",
        _BSD_CONDITIONS + "{with the distribution. This software is provided}",
    ),
    Template(
        "bsd-3-notice",
        "bsd-3",
        _BSD_CONDITIONS
        + """with the distribution. Neither the name of the copyright holder nor the names of its contributors may be
        used {to endorse or promote products} derived from this software without specific prior written permission""",
    ),
    Template(
        "gpl-2-notice",
        "gpl-2",
        _GPL_GRANT
        + "{version 2} of the License, or (at your option) any later version",
    ),
    Template(
        "gpl-3-notice",
        "gpl-3",
        _GPL_GRANT
        + "{version 3} of the License, or (at your option) any later version",
    ),
    Template(
        "mpl-2-notice",
        "mpl-2",
        """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "isc-notice",
        "isc",
        """{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee is
        hereby granted}, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        """This is {free and unencumbered software released into the public domain}. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = CORE_PHRASES + REFERENCES + NOTICES
