"""Least-norm fits of singular groups, and streams that restart."""

from __future__ import annotations

import numpy as np
from tablesmith.plans import streams


def test_flag_stream_restarts_with_its_fences(spark, sf_small, scratch_dir):
    first = streams.stream_outlier_flags(spark, sf_small, f"{scratch_dir}/flags").count()
    assert streams.stream_outlier_flags(spark, sf_small, f"{scratch_dir}/flags").count() == first > 0
