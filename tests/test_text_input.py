"""Raw text input: lines keep file order, and the command line clusters a folder of files."""

import glob
import os

import pytest

from sparkmeans.__main__ import main


def write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_command_line(spark, scratch_dir, capsys):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    write(os.path.join(src, "part.csv"), ["x,1,1", "y,2,2", "z,9,9", "w,10,10", "bad,a,1"])
    out = os.path.join(scratch_dir, "out")
    assert main([src, out, "2", "1", "2"]) == 0
    text = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            text.extend(line.rstrip("\n") for line in fh)
    assert text == ["x,1,1,0", "y,2,2,0", "z,9,9,1", "w,10,10,1"]
    assert "converged=True" in capsys.readouterr().out


def test_command_line_labels_new_files_with_a_saved_model(spark, scratch_dir):
    first, later = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "later")
    os.makedirs(first)
    os.makedirs(later)
    write(os.path.join(first, "part.csv"), ["x,1,1", "y,2,2", "z,9,9", "w,10,10"])
    write(os.path.join(later, "part.csv"), ["new,8,8", "other,0,1", "bad,,1"])
    fitted, labelled = os.path.join(scratch_dir, "fitted"), os.path.join(scratch_dir, "labelled")
    assert main([first, fitted, "2", "1", "2"]) == 0
    assert main([later, labelled, "2", "1", "2", "--model", fitted + "_model"]) == 0
    assert sorted(r["value"] for r in spark.read.text(labelled).collect()) == ["new,8,8,1", "other,0,1,0"]
    with pytest.raises(ValueError):
        main([later, os.path.join(scratch_dir, "one"), "2", "1", "--model", fitted + "_model"])
