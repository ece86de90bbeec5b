import pytest

from tabwright.llm import task_files


def test_failed_attempt_leaves_no_visible_file_and_retries_commit_one(tmp_path):
    uri = f"file:{tmp_path}/new folder/part.gz"
    with pytest.raises(InterruptedError), task_files.create_file(uri) as stream:
        stream.write(b"ha")
        raise InterruptedError
    assert not list(tmp_path.glob("*/[!.]*"))

    for _ in range(2):
        with task_files.create_file(uri) as stream:
            stream.write(b"whole")
    assert (
        len(list(tmp_path.glob("*/[!.]*"))) == 1
        and task_files.open_file(uri).read() == b"whole"
    )
