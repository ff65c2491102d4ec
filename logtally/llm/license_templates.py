"""Text templates for license detection."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "reserved")


@dataclass(frozen=True)
class License:
    name: str
    category: str
    wordings: tuple[str, ...]


def _spdx_license(name: str, category: str, *templates: str) -> License:
    return License(name, category, (f"SPDX-License-Identifier: {name}", *templates))


def _gnu_license(prefix: str, title: str, version: str) -> License:
    short_version = version.removesuffix(".0")
    return _spdx_license(
        f"{prefix}-{version}",
        "copyleft",
        f"GNU {title}, version {short_version}",
        f"GNU {title} v{short_version}",
        f"GNU {title} as published by the Free Software Foundation, either version {short_version}",
    )


def _creative_commons_licenses(code: str, title: str, category: str) -> list[License]:
    return [
        License(
            f"CC-{code}-{version}",
            category,
            (f"CC {code} {version}", f"Creative Commons {title} {version}"),
        )
        for version in ("3.0", "4.0")
    ]


_BSD_CONDITIONS = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Common licenses by SPDX identifier, with their titles and boilerplate text.
LICENSES = (
    License("CC0-1.0", "public-domain", ("CC0 1.0",)),
    _spdx_license(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    _spdx_license(
        "MIT",
        "permissive",
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    _spdx_license(
        "Apache-2.0", "permissive", "Apache License, Version 2.0", "Apache License 2.0"
    ),
    _spdx_license("BSD-2-Clause", "permissive", "BSD 2-Clause", _BSD_CONDITIONS),
    _spdx_license(
        "BSD-3-Clause",
        "permissive",
        "BSD 3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software",
    ),
    _spdx_license(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    _spdx_license(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    _gnu_license("LGPL", "Lesser General Public License", "2.1"),
    _gnu_license("LGPL", "Lesser General Public License", "3.0"),
    _gnu_license("GPL", "General Public License", "2.0"),
    _gnu_license("GPL", "General Public License", "3.0"),
    _gnu_license("AGPL", "Affero General Public License", "3.0"),
    *_creative_commons_licenses("BY", "Attribution", "permissive"),
    *_creative_commons_licenses("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_creative_commons_licenses("BY-ND", "Attribution-NoDerivatives", "restricted"),
    *_creative_commons_licenses("BY-NC", "Attribution-NonCommercial", "restricted"),
    *_creative_commons_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_creative_commons_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    License("All-Rights-Reserved", "reserved", ("All rights reserved",)),
)
