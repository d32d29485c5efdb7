"""The licence names and notices that a scan looks for by default."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies a license.

    Without `key_phrases`, the template is a license name and must match word for word. With them, it
    is a notice and can match approximately, provided every key phrase is present.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Common names of four license families.
LICENSE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Clauses that grant or reserve rights, taken from the license texts and their standard headers.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "lgpl",
        "under the GNU Lesser General Public License",
        ("lesser general public license",),
    ),
    LicenseTemplate(
        "agpl",
        "under the GNU Affero General Public License",
        ("affero general public license",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("permission to use", "with or without fee"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("cc0",)),
    LicenseTemplate(
        "cc-by", "Creative Commons Attribution", ("creative commons attribution",)
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", ("cc by sa",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution sharealike",),
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", ("cc by nd",)),
    LicenseTemplate("cc-by-nc", "CC BY-NC", ("cc by nc",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("attribution noncommercial",),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
)
