"""The library and its tests stand alone: neither imports the entry module or the
timing and check scripts, and the library names no data folder."""

import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def sources(folder: str):
    return [p for p in (ROOT / folder).rglob("*.py")]


def test_library_and_tests_do_not_import_entry_or_checks():
    this = pathlib.Path(__file__).resolve()
    for path in sources("kiln") + sources("tests"):
        if path.resolve() == this:
            continue
        text = path.read_text(encoding="utf-8")
        assert "import __spark_entry__" not in text, path
        assert "from _checks" not in text and "import _checks" not in text, path


def test_library_names_no_data_folder():
    for path in sources("kiln"):
        assert "/root/testdata" not in path.read_text(encoding="utf-8"), path
