"""Default phrases and notice templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a license notice. Licenses whose notices differ by only a few words share a ``family``."""

    label: str
    family: str
    text: str


# License names that determine the label when matched as a contiguous phrase.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_NOTICES = (
    "This work is licensed under the GNU {name} Public License",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
    "as published by the Free Software Foundation",
)
_CC_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CC_NOTICES = (
    "Licensed under {label} 4.0",
    "This work is licensed under a Creative Commons {name} 4.0 International License",
)

# Standard notices and opening sentences of common public licenses.
TEMPLATES = (
    *[
        LicenseTemplate(label, family, notice.format(label=label, name=name))
        for family, names, notices in (
            ("gnu", _GNU_NAMES, _GNU_NOTICES),
            ("cc", _CC_NAMES, _CC_NOTICES),
        )
        for label, name in names.items()
        for notice in notices
    ],
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "apache",
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "cc0",
        "cc0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    LicenseTemplate(
        "all-rights-reserved", "all-rights-reserved", "All rights reserved"
    ),
)
