"""Crest files: names, decoding onto white, the inline PNG catalog and coverage.

The PNG files are generated by the test with zlib and struct.
"""

import base64
import datetime as dt
import struct
import urllib.parse
import zlib

import pandas as pd
import pytest

from matchlens.functions.png import decode_rgb_on_white, encode_rgb_png
from matchlens.operators import crests


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def png(width, height, colour, pixels, palette=None, trns=None, bits=8):
    """PNG of ``pixels`` (list of rows of sample tuples), filter 0 on every line."""
    raw = b"".join(b"\x00" + bytes(v for px in row for v in px) for row in pixels)
    out = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, bits, colour, 0, 0, 0))
    if palette:
        out += chunk(b"PLTE", bytes(v for c in palette for v in c))
    if trns:
        out += chunk(b"tRNS", bytes(trns))
    return out + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def white(c, a):
    return round((c * a + 255 * (255 - a)) / 255)


CASES = {
    "rgb": (png(1, 1, 2, [[(1, 2, 3)]]), [1, 2, 3]),
    "rgba": (png(1, 1, 6, [[(200, 10, 0, 128)]]), [white(200, 128), white(10, 128), white(0, 128)]),
    "grey": (png(1, 1, 0, [[(100,)]]), [100, 100, 100]),
    "grey_alpha": (png(1, 1, 4, [[(100, 128)]]), [white(100, 128)] * 3),
    "palette": (png(1, 1, 3, [[(0,)]], palette=[(9, 8, 7)], trns=[0]), [9, 8, 7]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_decoder_flattens_onto_white(name):
    data, expected = CASES[name]
    assert decode_rgb_on_white(data) == (1, 1, expected)


def test_filters_and_size():
    rows = [[(x * 10 % 256, y * 20 % 256, (x + y) % 256) for x in range(9)] for y in range(7)]
    # Up and Paeth filters on alternate lines, written by hand.
    raw = b""
    prev = [0] * 27
    for y, row in enumerate(rows):
        line = [v for px in row for v in px]
        if y % 2:
            raw += b"\x02" + bytes((v - p) % 256 for v, p in zip(line, prev))
        else:
            raw += b"\x01" + bytes((line[i] - (line[i - 3] if i >= 3 else 0)) % 256 for i in range(27))
        prev = line
    data = (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", struct.pack(">IIBBBBB", 9, 7, 8, 2, 0, 0, 0))
        + chunk(b"IDAT", zlib.compress(raw))
        + chunk(b"IEND", b"")
    )
    w, h, rgb = decode_rgb_on_white(data)
    assert (w, h) == (9, 7)
    assert rgb == [v for row in rows for px in row for v in px]


def test_encoder_round_trip():
    rgb = [(i * 7) % 256 for i in range(5 * 3 * 3)]
    assert decode_rgb_on_white(encode_rgb_png(5, 3, rgb)) == (5, 3, rgb)


def crest_table(spark, files):
    when = dt.datetime(2024, 1, 1)
    rows = [
        (f"file:/data/crests/{urllib.parse.quote(name)}.png", when, len(data), data) for name, data in files.items()
    ]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")


@pytest.fixture(scope="module")
def files():
    big = png(8, 8, 2, [[(x * 30, y * 30, 90) for x in range(8)] for y in range(8)])
    return {
        "Grêmio Alfa": CASES["rgba"][0],
        "Beta + Sul": CASES["palette"][0],
        "Gama": big,
        "Delta": b"not an image at all",
        "Epsilon": big[: len(big) // 2],
        "Nobody FC": CASES["rgb"][0],
    }


def test_file_names_decode_to_team_names(spark, files):
    names = {r["name"] for r in crests.crest_file_teams(crest_table(spark, files)).collect()}
    assert names == set(files)


def test_pixels_skip_unreadable_files(spark, files):
    got = {r["path"]: (r["width"], r["height"], list(r["rgb"])) for r in crests.crest_pixels(crest_table(spark, files)).collect()}
    assert len(got) == 4
    alfa = [v for k, v in got.items() if "Alfa" in k][0]
    assert alfa == (1, 1, CASES["rgba"][1])


def test_catalog_is_sorted_single_line_png_matching_pixels(spark, files):
    teams = spark.createDataFrame([("Grêmio Alfa",), ("Beta + Sul",), ("Gama",), ("Delta",), ("Zeta",)], "team string")
    table = crest_table(spark, files)
    rows = crests.crest_catalog(table, teams).collect()
    assert [r["team"] for r in rows] == sorted(["Grêmio Alfa", "Beta + Sul", "Gama"])
    pixels = {r["path"]: list(r["rgb"]) for r in crests.crest_pixels(table).collect()}
    for r in rows:
        assert r["data_uri"].startswith("data:image/png;base64,")
        payload = r["data_uri"].split(",", 1)[1]
        assert "\n" not in payload and "\r" not in payload
        decoded = base64.b64decode(payload)
        assert (decoded[24], decoded[25]) == (8, 2)
        path = f"file:/data/crests/{urllib.parse.quote(r['team'])}.png"
        assert decode_rgb_on_white(decoded)[2] == pixels[path]


def test_coverage_findings(spark, files):
    teams = spark.createDataFrame([("Grêmio Alfa",), ("Delta",), ("Zeta",)], "team string")
    got = {(r["kind"], r["name"]) for r in crests.crest_coverage(crest_table(spark, files), teams).collect()}
    assert got == {
        ("team_without_crest", "Delta"),
        ("team_without_crest", "Zeta"),
        ("unreadable_file", "Delta"),
        ("unreadable_file", "Epsilon"),
        ("file_without_team", "Beta + Sul"),
        ("file_without_team", "Gama"),
        ("file_without_team", "Nobody FC"),
    }


def test_real_crest_files_decode(spark, small_dir):
    from matchlens.sources.tables import read_crest_files

    table = read_crest_files(spark, small_dir)
    pixels = crests.crest_pixels(table).collect()
    assert pixels
    for r in pixels:
        assert len(r["rgb"]) == 3 * r["width"] * r["height"]
        assert all(0 <= v <= 255 for v in r["rgb"])


def test_crest_folder_reader(spark, files):
    import os
    import tempfile

    from matchlens.sources.tables import read_crest_folder

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "nested"))
    for i, (name, data) in enumerate(files.items()):
        sub = "nested" if i % 2 else ""
        with open(os.path.join(folder, sub, urllib.parse.quote(name) + ".png"), "wb") as fh:
            fh.write(data)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a crest")
    table = read_crest_folder(spark, folder)
    assert table.columns == ["path", "modified_at", "length", "content"]
    names = {r["name"] for r in crests.crest_file_teams(table).collect()}
    assert names == set(files)
    assert crests.crest_pixels(table).count() == 4


def test_few_pictures_are_unpacked_at_a_time():
    content = [encode_rgb_png(64, 64, [i] * 64 * 64 * 3) for i in range(200)] + [b"no picture"]
    batch = pd.DataFrame({"path": range(201), "content": content}, index=range(5, 206))
    parts = list(crests._decoded(iter([batch, batch.head(0)])))
    assert max(sum(map(len, part.rgb.dropna())) for part in parts) < 1_100_000
    whole = pd.concat(parts)
    assert whole.path.tolist() == list(range(201)) and [rgb[0] for rgb in whole.rgb[:-1]] == list(range(200)) and whole.rgb.iloc[-1] is None
