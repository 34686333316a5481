import pytest


@pytest.fixture
def lose_last_commit(tmp_path):
    """Return a function that deletes the latest commit from every checkpoint.

    This simulates a crash after a batch writes its output but before it commits.
    """

    def delete_latest_commits() -> None:
        for commits_dir in tmp_path.rglob("commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
            )
            latest_commit.unlink()
            latest_commit.with_name(f".{latest_commit.name}.crc").unlink(
                missing_ok=True
            )

    return delete_latest_commits
