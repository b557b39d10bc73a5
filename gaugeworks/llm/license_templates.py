"""Standard notice templates for common licenses, using their official wording."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


TEMPLATES = (
    Template("mit", "Under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    Template("apache", "Apache License, Version 2.0"),
    Template(
        "apache",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    Template("gpl", "GNU General Public License"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc-by", "Licensed under CC BY 4.0"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "Under CC BY-SA"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nc", "Under CC BY-NC"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-nd", "Under CC BY-ND"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Names used to detect mentions of the most common licenses.
LICENSE_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)
