"""Recorded text feeds, read from small files that the tests write."""

from __future__ import annotations

from touchline.functions.constants import WIRE_FIELDS
from touchline.sources.recordings import scan_recording, store_recording


def record(i: int) -> str:
    return ",".join(str(i * 100 + k) for k in range(len(WIRE_FIELDS)))


def test_lines_keep_their_position_over_files_and_blocks(spark, tmp_path):
    # Readings made up for the test, some of them broken on purpose.
    feeds = {7: [record(i) for i in range(300)], 8: [record(i) for i in range(5)]}
    feeds[7][10], feeds[7][150], feeds[7][299] = "1,2,3", record(1) + ",9", record(1) + "x"
    feeds[7][11] = feeds[7][12]
    feeds[8][0] = ""
    for match, lines in feeds.items():
        folder = tmp_path / "feed" / f"match_id={match}"
        folder.mkdir(parents=True)
        cuts = [0, len(lines) // 3, len(lines) // 2, len(lines)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            (folder / f"{i}.txt").write_text("".join(line + "\n" for line in lines[a:b]))
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "2000")  # several tasks for a file
    try:
        readings, rejects = scan_recording(spark, str(tmp_path / "feed"))
        got = {(r[0], r[1]): ",".join(map(str, r[2:])) for r in readings.collect()}
        bad = {(r.match_id, r.seq): (r.status, r.value) for r in rejects.collect()}
        store_recording(spark, str(tmp_path / "feed"), str(tmp_path / "readings"), str(tmp_path / "rejects"))
    finally:
        spark.conf.set(setting, usual)
    every = {(m, i + 1): line for m, lines in feeds.items() for i, line in enumerate(lines)}
    assert bad == {(7, 11): ("short", "1,2,3"), (7, 151): ("extra_fields", every[7, 151]),
                   (7, 300): ("bad_field", every[7, 300]), (8, 1): ("short", "")}
    assert got == {k: line for k, line in every.items() if k not in bad}
    assert spark.read.parquet(str(tmp_path / "readings")).count() == len(got)
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == len(bad)
