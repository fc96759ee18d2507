"""Wide text in several files, the header rows in the first."""

from cadenza.sources import csv


def test_names_come_from_the_first_file(spark, tmp_path):
    folder = tmp_path / "wide text"
    folder.mkdir()
    (folder / "part-0.csv").write_text("feature,a,b\nstatistics,max,min\nnumber,01,02\ntrack_id,,\n")
    # Larger files are read first.
    (folder / "part-1.csv").write_text("".join(f"{i},{i}.5,2\n" for i in range(500)))
    wide = csv.read_multiheader_wide(spark, str(folder))
    assert wide.columns == ["track_id", "a_max_01", "b_min_02"]
    assert wide.count() == 500
