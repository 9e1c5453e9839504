"""Small inputs built inside the tests, and reading text output back in file-name order."""

from __future__ import annotations

import glob
import os

from pairpath.sources.tables import TEXT_LINES_SCHEMA


def lines_frame(spark, lines, file="part-0.txt"):
    """A ``(file, line_no, value)`` table holding ``lines`` in order."""
    return spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(lines)], TEXT_LINES_SCHEMA)


def read_text_parts(folder):
    """All lines of the part files of a Spark text output, concatenated in file-name order."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out
