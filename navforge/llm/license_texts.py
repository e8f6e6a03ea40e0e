"""Reference phrases and templates for licence detection, as ``(label, text)`` pairs."""

# Phrases that assign a label on an exact match of consecutive words.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Conditions that can follow "CC BY", as in BY-SA or BY-NC-ND. Elsewhere they are treated as ordinary words.
ATTRIBUTION, CONDITIONS = "by", ("nc", "nd", "sa")

# Standard notices of public licences, and the most distinctive sentences from their full texts.
TEMPLATES = (
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD Clause"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("gpl-2", "under the GNU General Public License, version 2"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", "under the GNU General Public License, version 3"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    ("lgpl-2.1", "under the GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", "under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "under the GNU Affero General Public License, version 3"),
    ("mpl-2", "subject to the terms of Mozilla Public License 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "under Creative Commons Attribution License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "under Creative Commons Attribution-ShareAlike License"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "under Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "under Creative Commons Attribution-NonCommercial License"),
    ("all-rights-reserved", "All rights reserved"),
)
