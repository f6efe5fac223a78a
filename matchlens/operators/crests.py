"""Team crests: file names to teams, pixels on white, inline PNG catalog, coverage.

Decoding and encoding are the only Python work on executors: one pass over
Arrow batches of files, after a join has cut them down to the ones needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from struct import error as struct_error

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.png import NotAPng, decode_rgb_on_white, encode_rgb_png
from matchlens.session import ship_code


def crest_name() -> Column:
    """The name that the ``path`` of a crest file spells."""
    segment = F.regexp_extract("path", r"([^/]*)$", 1)
    stem = F.regexp_replace(segment, r"\.png$", "")
    return F.coalesce(F.try_url_decode(F.replace(stem, F.lit("+"), F.lit("%2B"))), stem)


def crest_file_teams(crest_files: DataFrame) -> DataFrame:
    """The team name each crest file's name spells.

    The last path segment loses its '.png' ending and is percent-decoded as
    UTF-8; a '+' stays a plus.  No trimming or alias mapping is applied.
    """
    return crest_files.select("path", crest_name().alias("name"))


#: So many colour values are held at a time.  Pictures take far more room than their files.
VALUES_AT_ONCE = 1_000_000


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace ``content`` by width, height and rgb, all null for an unreadable file, a few files at a time."""
    for batch in batches:
        begin, values, pixels = 0, 0, []
        for end, data in enumerate(batch["content"], 1):
            try:
                pixels.append(decode_rgb_on_white(data))
                values += len(pixels[-1][2])
            except (NotAPng, TypeError, ValueError, IndexError, struct_error):
                pixels.append((None, None, None))
            if values >= VALUES_AT_ONCE or end == len(batch):
                files = batch.iloc[begin:end].drop(columns="content")
                yield files.assign(**{name: pd.Series(x, files.index, object) for name, x in zip(("width", "height", "rgb"), zip(*pixels))})
                begin, values, pixels = end, 0, []


def crest_pixels(crest_files: DataFrame) -> DataFrame:
    """Readable crest files as RGB pixels flattened onto white."""
    ship_code(crest_files.sparkSession)

    def readable(batches):
        for files in _decoded(batches):
            yield files[files["width"].notna()]

    return crest_files.select("path", "content").mapInPandas(readable, "path string, width int, height int, rgb array<int>")


def crest_catalog(crest_files: DataFrame, teams: DataFrame) -> DataFrame:
    """One inline PNG data URI per canonical team with a readable crest, by team name.

    Files are matched to teams by exact name first, so only files of known
    teams are decoded; when several readable files spell one team the one
    with the least path is used.
    """
    ship_code(crest_files.sparkSession)

    def encoded(batches):
        for files in _decoded(batches):
            files = files[files["width"].notna()]
            png = [encode_rgb_png(*x) for x in zip(files["width"], files["height"], files["rgb"])]
            yield files[["team", "path"]].assign(png=pd.Series(png, files.index, object))

    named = crest_files.select(crest_name().alias("team"), "path", "content")
    wanted = named.join(teams.select("team").distinct(), "team", "left_semi")
    images = wanted.mapInPandas(encoded, "team string, path string, png binary")
    chosen = images.groupBy("team").agg(F.min_by("png", "path").alias("png"))
    uri = F.concat(F.lit("data:image/png;base64,"), F.regexp_replace(F.base64("png"), r"[\r\n]", ""))
    return chosen.select("team", uri.alias("data_uri")).orderBy("team")


def crest_coverage(crest_files: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams without a readable crest, readable crests without a team, unreadable files."""
    ship_code(crest_files.sparkSession)

    def checked(batches):
        for files in _decoded(batches):
            yield pd.DataFrame({"name": files["name"], "readable": files["width"].notna()})

    files = crest_files.select(crest_name().alias("name"), "content").mapInPandas(checked, "name string, readable boolean")
    names = files.groupBy("name").agg(F.max("readable").alias("readable"), F.max(~F.col("readable")).alias("unreadable"))
    known = teams.select(F.col("team").alias("name")).distinct().withColumn("team", F.lit(True))
    both = names.join(known, "name", "full").na.fill(False, ["readable", "unreadable", "team"])
    kinds = F.array(
        F.when(F.col("team") & ~F.col("readable"), F.lit("team_without_crest")),
        F.when(F.col("readable") & ~F.col("team"), F.lit("file_without_team")),
        F.when(F.col("unreadable"), F.lit("unreadable_file")),
    )
    return both.select(F.explode(F.array_compact(kinds)).alias("kind"), "name")


CELLS = 8
#: Two pictures look alike if all their cells' colours differ by less than this.
ALIKE = 8.5
BOX = 6 * ALIKE
#: Pairs looked at together by one cell, and by all cells.
PAIRS_AT_ONCE, PAIRS_COMPARED = 4_000_000, 20_000


def cell_colours(width: int, height: int, rgb) -> np.ndarray:
    """The mean red, green and blue of 8 by 8 equal cells, whatever the size; split pixels count by their share.

    Sums are whole numbers, so a picture and its copy of several times the size have the same means.
    """

    def shares(size: int) -> np.ndarray:
        cell, pixel = np.arange(CELLS)[:, None] * size, np.arange(size) * CELLS
        return np.clip(np.minimum(cell + size, pixel + CELLS) - np.maximum(cell, pixel), 0, None)

    pixels = np.asarray(rgb, np.int64).reshape(height, width, 3)
    return np.einsum("ay,bx,yxc->abc", shares(height), shares(width), pixels, optimize=True) / (height * width)


def _boxes(cells: np.ndarray) -> list[int]:
    """The box that holds a picture, then the others that may hold pictures like it.

    Boxes divide pictures by the mean colours of the left and the right of their middle, in steps of ``BOX``.  If all cells of
    two pictures differ by less than ``ALIKE``, so do these means.  The margin covers rounding.
    """
    marks = np.concatenate([cells[2:6, 2:4].mean((0, 1)), cells[2:6, 4:6].mean((0, 1))])
    own, least, most = (np.floor((marks + by) / BOX).astype(int).tolist() for by in (0, -ALIKE - 1e-6, ALIKE + 1e-6))
    number = lambda steps: sum((s + 1) << 8 * i for i, s in enumerate(steps))
    around = map(number, product(*[range(a, b + 1) for a, b in zip(least, most)]))
    return [number(own), *[box for box in around if box != number(own)]]


def _alike_in_box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the pictures of one box with all that may be like them."""
    files = pa.Table.from_batches(list(batches)).combine_chunks()
    paths = files["path"].combine_chunks()
    cells = files["cells"].combine_chunks().flatten().to_numpy().reshape(len(files), -1)
    held = np.flatnonzero(files["held"].to_numpy())
    if not len(held):
        return
    place = np.unique(paths.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    # A few cells from all over the picture tell most pairs apart.
    samples = np.ascontiguousarray(cells[:, ::25].T)
    rows = max(1, PAIRS_AT_ONCE // len(held))
    for begin in range(0, len(files), rows):
        part = slice(begin, begin + rows)
        a, b = np.nonzero((np.abs(samples[0, part, None] - samples[0, held]) < ALIKE) & (place[part, None] < place[held]))
        a, b = a + begin, held[b]
        for cell in samples[1:]:
            near = np.abs(cell[a] - cell[b]) < ALIKE
            a, b = a[near], b[near]
        for at in range(0, len(a), PAIRS_COMPARED):
            first, second = a[at : at + PAIRS_COMPARED], b[at : at + PAIRS_COMPARED]
            difference = np.abs(cells[first] - cells[second]).max(1)
            alike = difference < ALIKE
            yield pa.RecordBatch.from_arrays([paths.take(pa.array(first[alike])), paths.take(pa.array(second[alike])), pa.array(difference[alike])], ["path_a", "path_b", "difference"])


def crest_lookalikes(crest_files: DataFrame) -> DataFrame:
    """Pairs of readable crest files that show the same picture: (path_a, path_b, difference).

    Pictures are put into boxes by colour.  Each is compared with those of the boxes that may hold pictures like it, within
    the task of the box, so that only pairs that are alike leave it.
    """
    spark = crest_files.sparkSession
    ship_code(spark)

    def divided(batches):
        for files in _decoded(batches):
            files = files[files["width"].notna()]
            cells = [cell_colours(*x) for x in zip(files["width"], files["height"], files["rgb"])]
            yield pd.DataFrame({"path": files["path"], "cells": pd.Series([c.ravel() for c in cells], files.index, object), "boxes": pd.Series([_boxes(c) for c in cells], files.index, object)})

    # Many small files fit into one part of the table, but take long to decode.
    spread = crest_files.select("path", "content").repartition(spark.sparkContext.defaultParallelism * 2)
    files = spread.mapInPandas(divided, "path string, cells array<double>, boxes array<long>")
    boxed = files.select("path", "cells", F.posexplode("boxes").alias("at", "box")).select("box", "path", "cells", (F.col("at") == 0).alias("held"))
    return boxed.groupBy("box").applyInArrow(_alike_in_box, "path_a string, path_b string, difference double")
