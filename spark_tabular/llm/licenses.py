"""License scans by conditional compression.

In blocks of lines that may hold license notices, each template marks the words that could be its own. These words
are compressed alone and once more with the template as a raw Zstandard dictionary. Where templates compete, the
one that saves most bytes wins, and it is reported with the exact differences in wording; its words are taken out, and the
rest of the block is searched again until no template fits.
"""

from __future__ import annotations

import re
from collections import Counter
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.text import binary_text, map_batches, read_table

# Wordings of common public licenses and notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    ],
    "MIT": [
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "Licensed under the BSD 3-Clause License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
}

_CUES = (b"licen", b"permission", b"redistribut", b"warrant", b"free software")
_WORD = re.compile(rb"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case, without punctuation around them."""
    return _WORD.findall(text.lower())


def candidate_blocks(text: bytes, vocabulary: frozenset[bytes]) -> list[tuple[int, int]]:
    """Start and end of runs of lines that belong together and hold a cue word: a line joins a run if it has
    a cue or most of its words are words of a template."""
    if not any(cue in text.lower() for cue in _CUES):
        return []
    blocks, start, end, cued, at = [], None, 0, False, 0
    for line in [*text.split(b"\n"), None]:
        cue = line is not None and any(c in line.lower() for c in _CUES)
        near = cue or bool(line and (own := words_of(line)) and 5 * sum(w in vocabulary for w in own) >= 4 * len(own))
        if near:
            start, end, cued = at if start is None else start, at + len(line), cued or cue
        elif line is None or line.strip():
            if start is not None and cued:
                blocks.append((start, end))
            start, cued = None, False
        at += len(line or b"") + 1
    return blocks


def places(template: np.ndarray, words: np.ndarray, most: int) -> list[tuple[int, int, int]]:
    """Where ``words`` hold the template with at most ``most`` words changed, added or missing: the number of
    these, start and end, the best end for each start.

    A cell has the fewest changes up to a word and, in its lower 32 bits, where that stretch starts.
    """
    one = 1 << 32
    cells = np.arange(len(words) + 1)
    ramp = cells * one
    for word in template:
        best = cells + one
        np.minimum(best[1:], cells[:-1] + (words != word) * one, out=best[1:])
        cells = np.minimum.accumulate(best - ramp) + ramp
    changed, start = cells >> 32, cells & (one - 1)
    ends = np.flatnonzero((changed <= min(most, len(template) - 1)) & (start < np.arange(len(cells))))
    ends = ends[np.lexsort((-ends, changed[ends], start[ends]))]
    ends = ends[np.unique(start[ends], return_index=True)[1]]
    return list(zip(changed[ends].tolist(), start[ends].tolist(), ends.tolist(), strict=True))


class LicenseScanner:
    def __init__(self, templates: dict[str, list[str]]):
        self._plain = zstandard.ZstdCompressor(level=9)
        self._templates = []
        self.vocabulary = frozenset(w for texts in templates.values() for text in texts for w in words_of(text.encode()))
        self._ids = {w: k for k, w in enumerate(sorted(self.vocabulary))}
        for name, texts in templates.items():
            for text in texts:
                words = words_of(text.encode())
                known = zstandard.ZstdCompressionDict(b" ".join(words), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                ids = np.array([self._ids[w] for w in words])
                self._templates.append((name, words, ids, Counter(ids.tolist()), zstandard.ZstdCompressor(level=9, dict_data=known)))

    def saved(self, words: list[bytes], template: int) -> tuple[int, float]:
        """Bytes that the template saves when the words are compressed, and their share."""
        text = b" ".join(words)
        alone = len(self._plain.compress(text))
        less = alone - len(self._templates[template][-1].compress(text))
        return less, less / alone

    def _fitting(self, words: list[bytes], ids: np.ndarray, max_changed: float) -> list[tuple[int, int, int, int, float]]:
        """Start, end, template, changed words and bytes saved of notices that don't overlap."""
        present, found = set(ids.tolist()), []
        for k, (_, template, own, counts, _) in enumerate(self._templates):
            most = int(max_changed * len(template))
            # Every word that stays unchanged must be there.
            if min(len(words), sum(n for w, n in counts.items() if w in present)) >= len(template) - most:
                taken = np.zeros(len(words), bool)
                for changed, start, end in sorted(places(own, ids, most), key=lambda x: (x[0], x[1], -x[2])):
                    if taken[start:end].any():
                        continue
                    less, share = self.saved(words[start:end], k)
                    if less > 0:
                        found.append((-less, changed, k, start, end, share))
                        taken[start:end] = True
        seen, chosen = np.zeros(len(words), bool), []
        for _, changed, k, start, end, saved in sorted(found):
            # What overlaps a better one waits until that one's words are out, and so does all that overlaps it.
            if not seen[start:end].any():
                chosen.append((start, end, k, changed, saved))
            seen[start:end] = True
        return sorted(chosen)

    def notices(self, block: bytes, max_changed: float) -> list[tuple[str, float, int, int, str]]:
        """Name, share of bytes saved, template words, changed words and the differences of each notice, in order."""
        words = words_of(block)
        ids = np.array([self._ids.get(w, -1) for w in words])
        found, rest = [], [(0, len(words))]
        while rest:
            first, last = rest.pop()
            at = first
            chosen = self._fitting(words[first:last], ids[first:last], max_changed) if first < last else []
            for start, end, k, changed, saved in chosen:
                name, template = self._templates[k][:2]
                own = words[first + start : first + end]
                edits = [
                    ("-" + b" ".join(template[a:b]).decode() if b > a else "") + ("+" + b" ".join(own[c:d]).decode() if d > c else "")
                    for kind, a, b, c, d in SequenceMatcher(None, template, own, autojunk=False).get_opcodes() if kind != "equal"
                ]
                found.append((first + start, (name, saved, len(template), changed, "; ".join(edits))))
                rest.append((at, first + start))
                at = first + end
            if chosen:
                rest.append((at, last))
        return [notice for _, notice in sorted(found)]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, max_changed: float = 0.2) -> DataFrame:
    """A row for each notice found in ``docs`` (doc_id, text): where it is, its license and how its wording differs.

    ``start_byte`` and ``end_byte`` bound the block of lines, which may hold several notices. A notice counts if at most ``max_changed`` of the
    template's words are changed, added or missing; ``differences`` lists them, and is empty for the exact
    wording. Documents without a notice, null and empty texts give no row.
    """
    scanners: list[LicenseScanner] = []

    def scan(batch: pa.RecordBatch) -> dict:
        if not scanners:
            scanners.append(LicenseScanner(templates))
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for start, end in candidate_blocks(text, scanners[0].vocabulary):
                rows += [(doc_id, start, end, *notice) for notice in scanners[0].notices(text[start:end], max_changed)]
        names = ("doc_id", "start_byte", "end_byte", "license", "bytes_saved", "template_words", "changed_words", "differences")
        return dict(zip(names, zip(*rows, strict=True) if rows else [()] * len(names), strict=True))

    schema = "doc_id bigint, start_byte bigint, end_byte bigint, license string, bytes_saved double, template_words int, changed_words int, differences string"
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text()), scan, schema)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the license notices of all documents."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
