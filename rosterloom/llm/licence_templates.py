"""Default licence notice templates for licence scanning."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence notice and the key phrases a match must contain verbatim (by default, the whole notice).

    A ``base`` template is just the name of a licence. Its occurrences are also counted and reported.
    """

    label: str
    notice: str
    key_phrases: tuple[str, ...] = ()
    base: bool = False


# Licence names and the standard notices used to apply each licence to a work.
TEMPLATES = (
    LicenceTemplate("gpl", "GNU General Public License", base=True),
    LicenceTemplate("apache", "Apache License", base=True),
    LicenceTemplate("cc-by", "CC BY", base=True),
    LicenceTemplate("mit", "MIT License", base=True),
    LicenceTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenceTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenceTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenceTemplate("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    LicenceTemplate("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LicenceTemplate(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public",)
    ),
    LicenceTemplate(
        "agpl", "GNU Affero General Public License", ("Affero General Public",)
    ),
    LicenceTemplate(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache", "2.0")
    ),
    LicenceTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
        ("free of charge", "any person obtaining"),
    ),
    LicenceTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
        ("with or without fee",),
    ),
    LicenceTemplate(
        "mpl-2.0", "the Mozilla Public License, v. 2.0", ("Mozilla Public", "2.0")
    ),
    LicenceTemplate("epl", "Eclipse Public License"),
    LicenceTemplate("cc-by", "Creative Commons Attribution"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
)
