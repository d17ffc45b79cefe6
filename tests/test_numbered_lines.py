"""Lines are numbered the same whatever pieces the files are read in."""

import os
import tempfile

from eventlens.sources.text_files import numbered_lines


def test_numbers_do_not_depend_on_pieces(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    # Ten sorts before nine as text; the second file has no lines, the third no line feed at its end.
    files = {9: "a\r\n\n" + "".join(f"ü {i}\n" for i in range(300)), 8: "", 10: "x" * 700 + "\n \nlast"}
    for file_id, text in files.items():
        os.makedirs(f"{folder}/file_id={file_id}")
        with open(f"{folder}/file_id={file_id}/part-0.txt", "w", newline="", encoding="utf-8") as out:
            out.write(text)
    lines = [(f, line) for f in sorted(files) for line in files[f].removesuffix("\n").split("\n") if files[f]]
    expected = [(n, f, line) for n, (f, line) in enumerate(lines, 1)]
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ("64", "1000", before):
            spark.conf.set(key, size)
            assert [tuple(r) for r in numbered_lines(spark, folder).orderBy("line_no").collect()] == expected
    finally:
        spark.conf.set(key, before)
