"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A span matches if it scores at least ``min_score``; 1 requires the exact words."""

    label: str
    text: str
    min_score: float = 0.7


# Unversioned names of four license families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "gnu general public license", 1.0),
    LicenseTemplate("apache", "apache license", 1.0),
    LicenseTemplate("cc-by", "cc by", 1.0),
    LicenseTemplate("mit", "mit license", 1.0),
)

# Short identifiers for specific license terms, and the opening text of standard license notices.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved", 1.0),
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", 1.0),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nd", "CC BY-ND", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc0", "CC0 1.0 Universal", 1.0),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", 1.0),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", 1.0),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
