"""Test data builders and result comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
