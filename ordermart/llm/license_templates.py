"""License notice templates recognized by the scanner."""

import re
from dataclasses import dataclass
from functools import cached_property

_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


@dataclass(frozen=True)
class Template:
    """A lowercase license notice. {Key phrases} are required; other words only raise the score."""

    name: str
    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(phrase for _, phrase in self.key_phrases):
            raise ValueError(f"template {self.name} needs key phrases that have words")

    @cached_property
    def words(self) -> list[str]:
        return _WORD.findall(self.text)

    @cached_property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The key phrases as (offset in `words`, phrase words) pairs."""
        return [
            (len(_WORD.findall(self.text[: match.start()])), _WORD.findall(match[1]))
            for match in re.finditer(r"\{(.*?)\}", self.text)
        ]

    @property
    def longest_phrase(self) -> tuple[int, list[str]]:
        return max(self.key_phrases, key=lambda item: len(item[1]))


# The names of common licenses, and the opening words of their standard notices.
TEMPLATES = (
    Template("mit-name", "mit", "released under the {mit license}"),
    Template(
        "mit-grant",
        "mit",
        "{permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the software), {to deal in the software} "
        "without restriction",
    ),
    Template(
        "apache-name", "apache", "licensed under the {apache license}, version 2.0"
    ),
    Template("gpl-name", "gpl", "licensed under the gnu {general public license}"),
    Template(
        "lgpl-name", "lgpl", "licensed under the gnu {lesser general public license}"
    ),
    Template(
        "agpl-name", "agpl", "licensed under the gnu {affero general public license}"
    ),
    Template(
        "mpl-name",
        "mpl",
        "subject to the terms of the {mozilla public license}, v. 2.0",
    ),
    Template(
        "epl-name", "epl", "available under the terms of the {eclipse public license}"
    ),
    Template(
        "bsd-grant",
        "bsd",
        "{redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "{permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "this is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0-name", "cc0", "marked with {cc0 1.0} universal"),
    Template("cc-by-short", "cc-by", "licensed under {cc by 4.0}"),
    Template(
        "cc-by-name",
        "cc-by",
        "{creative commons attribution 4.0} international license",
    ),
    Template("cc-by-sa-short", "cc-by-sa", "licensed under {cc by-sa} 4.0"),
    Template(
        "cc-by-sa-name", "cc-by-sa", "{creative commons attribution-sharealike} 4.0"
    ),
    Template("cc-by-nc-short", "cc-by-nc", "licensed under {cc by-nc} 4.0"),
    Template(
        "cc-by-nc-name", "cc-by-nc", "{creative commons attribution-noncommercial} 4.0"
    ),
    Template(
        "rights-reserved", "all-rights-reserved", "copyright (c) {all rights reserved}"
    ),
)
