"""Templates for common licences: full texts, standard headers, distinctive passages and short notices.

The texts and headers are the published versions, stored as ``license_texts/<license>.<template>.txt``.
They are reference data for matching and do not describe this library's own licence.
"""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text that identifies a licence. ``license`` is an SPDX identifier where one exists."""

    license: str
    template: str
    text: str


def _load_published_templates() -> tuple[LicenseTemplate, ...]:
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=str)
    return tuple(
        LicenseTemplate(*file.name.rsplit(".", 2)[:2], file.read_text("utf-8"))
        for file in files
    )


PUBLISHED_TEXTS = _load_published_templates()

NOTICES = (
    LicenseTemplate("AGPL-3.0", "name", "GNU Affero General Public License, version 3"),
    LicenseTemplate("AGPL-3.0", "tag", "SPDX-License-Identifier: AGPL-3.0"),
    LicenseTemplate("All-Rights-Reserved", "notice", "All rights reserved."),
    LicenseTemplate("Apache-2.0", "name", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "tag", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "header",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    LicenseTemplate(
        "BSD",
        "grant",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("BSD-2-Clause", "tag", "SPDX-License-Identifier: BSD-2-Clause"),
    LicenseTemplate("BSD-3-Clause", "tag", "SPDX-License-Identifier: BSD-3-Clause"),
    LicenseTemplate(
        "BSD-3-Clause",
        "endorsement",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    LicenseTemplate("CC-BY-4.0", "code", "CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", "name", "Creative Commons Attribution 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "code", "CC BY-NC 4.0"),
    LicenseTemplate(
        "CC-BY-NC-4.0", "name", "Creative Commons Attribution-NonCommercial 4.0"
    ),
    LicenseTemplate("CC-BY-NC-ND-4.0", "code", "CC BY-NC-ND 4.0"),
    LicenseTemplate("CC-BY-NC-SA-4.0", "code", "CC BY-NC-SA 4.0"),
    LicenseTemplate("CC-BY-ND-4.0", "code", "CC BY-ND 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "code", "CC BY-SA 4.0"),
    LicenseTemplate(
        "CC-BY-SA-4.0", "name", "Creative Commons Attribution-ShareAlike 4.0"
    ),
    LicenseTemplate("CC0-1.0", "code", "CC0 1.0"),
    LicenseTemplate(
        "GPL",
        "header",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by",
    ),
    LicenseTemplate("GPL-2.0", "name", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-2.0", "tag", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("GPL-3.0", "name", "GNU General Public License, version 3"),
    LicenseTemplate("GPL-3.0", "tag", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate(
        "ISC",
        "grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate("LGPL", "name", "GNU Lesser General Public License"),
    LicenseTemplate("MIT", "name", "under the MIT License"),
    LicenseTemplate("MIT", "tag", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        "grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "notice",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
)

COMMON_TEMPLATES = NOTICES + PUBLISHED_TEXTS
