"""Fault injection that simulates a job crashing immediately after each commit."""

import pytest
from pyspark.errors import StreamingQueryException

from touchline.sources.folders import Folder


def crashes_after_first_publish(run_job):
    """Run a job with a crash injected after its first publish, and return whether it crashed."""
    original_publish = Folder.publish

    def publish_and_crash(folder, *args):
        result = original_publish(folder, *args)
        if not folder.path.endswith("stream_progress"):
            raise RuntimeError("made-up crash")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_and_crash)
        try:
            run_job()
        except (StreamingQueryException, RuntimeError) as error:
            assert "made-up crash" in str(error)
            return True
    return False
