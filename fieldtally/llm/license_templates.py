"""Text templates for license detection."""

import re
import string
from dataclasses import dataclass

# Words are delimited by ASCII punctuation, whitespace and control characters. Lowercase A-Z before matching.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


@dataclass(frozen=True)
class Template:
    """A license text of at least three words and the label assigned to its matches.

    `tolerance` is the fraction of words that a match may insert, delete or substitute. Every `required`
    phrase must still match exactly, which distinguishes notices that differ mainly by name or version.
    """

    label: str
    text: str
    tolerance: float = 0.0
    required: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return split_words(self.text)

    @property
    def max_edits(self) -> int:
        return int(self.tolerance * len(self.words))


BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Other common one-line license names and identifiers.
_NAME_TEMPLATES = (
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("bsd", "BSD 2-Clause License"),
    Template("bsd", "BSD 3-Clause License"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License, version 2"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation, either version {} of the License, or (at your"
    " option) any later version."
)

# Opening sentences of each license's standard notice.
_NOTICE_TEMPLATES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
        0.2,
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        0.2,
        ("Apache",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
        0.2,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.2,
    ),
    Template("gpl-2", _GNU_NOTICE.format(2), 0.2, ("GNU General Public", "version 2")),
    Template("gpl-3", _GNU_NOTICE.format(3), 0.2, ("GNU General Public", "version 3")),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
        0.2,
        ("Mozilla",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
        0.2,
    ),
)

TEMPLATES = BASE_PHRASES + _NAME_TEMPLATES + _NOTICE_TEMPLATES
