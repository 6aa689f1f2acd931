import numpy as np
import pytest

from impasto.cli import main
from tests.support import plain

SAMPLE_IMAGE = np.random.default_rng(0).integers(256, size=(8, 8, 3), dtype=np.uint8)


@pytest.fixture
def pictures(tmp_path):
    image_dir = tmp_path / "pictures"
    image_dir.mkdir()
    for name in ("Ana_Bel_1.png", "Ana_Bell_1.png", "Cy_1.png"):
        (image_dir / name).write_bytes(plain.encode_png(SAMPLE_IMAGE))
    (image_dir / "notes.txt").write_text("no picture")
    return image_dir


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and parses the printed table into sorted rows."""

    def run_command(*args) -> list[list[str]]:
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return sorted(
            [cell.strip() for cell in line.split("|")[1:-1]] for line in lines[1:]
        )

    return run_command


def test_ingest_train_generate_atlas_end_to_end(run, pictures, tmp_path):
    project_dir = tmp_path / "project"
    assert run("ingest", pictures, project_dir, "--duplicate=Ana", "--side=8") == [
        ["rejected", "1"],
        ["stored", "2"],
    ]
    run(
        "train",
        pictures,
        project_dir,
        "--side=8",
        "--epochs=1",
        "--depth=2",
        "--width=4",
    )
    history = run("train", pictures, project_dir, "--epochs=2", "--reset-rate")
    assert [row[:2] for row in history] == [["1", "2"], ["2", "2"]]

    assert run("generate", project_dir, "--count=2", "--side=12") == [
        ["progress0.png"],
        ["progress1.png"],
    ]
    assert plain.decode_png(
        (project_dir / "samples" / "progress1.png").read_bytes()
    ).shape == (12, 12, 3)
    with pytest.raises(ValueError, match="multiples of 4"):
        run("generate", project_dir, "--side=10")

    ((file_name, width, height, _),) = run(
        "atlas", project_dir, "--count=5", "--name=first"
    )
    assert plain.image_shape((project_dir / "atlases" / file_name).read_bytes()) == (
        int(height),
        int(width),
        3,
    )


def test_audit(run, pictures):
    assert run("audit", pictures) == [
        ["foreign", "other", "NULL", "NULL", "1"],
        ["sound", "png", "rgb", "8", "3"],
    ]


def test_preview(run, tmp_path):
    (tmp_path / "artists.csv").write_text("id,name\n10,Cy\n9,Ana\n")
    assert run("preview", tmp_path / "artists.csv") == [
        ["1", "9", "Ana"],
        ["2", "10", "Cy"],
    ]


def test_sweep_first_frame_matches_input_image(run, pictures, tmp_path):
    assert run("sweep", pictures / "Cy_1.png", tmp_path / "sweep", "--side=8") == [
        ["100"]
    ]
    assert np.array_equal(
        plain.decode_png((tmp_path / "sweep" / "Cy_1.png-000.png").read_bytes()),
        SAMPLE_IMAGE,
    )
