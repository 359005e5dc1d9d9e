"""What Python workers keep between operators."""

import os
from pathlib import Path

from quillstream.llm.filters import worker_cache


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_another_operator_gets_the_memory_of_the_one_before():
    worker_cache("first", lambda: [bytes([k % 251]) * 2000 for k in range(100_000)])
    later = [b"x" * 2000 for _ in range(100)]  # lies behind the cache, so the heap cannot simply shrink
    full = _resident_mb()
    assert worker_cache("second", dict) == {} and len(later) == 100
    assert full - _resident_mb() > 150
