"""Test that generated code for wide plans stays below the JVM's JIT method size limit."""

import re

from hourcast.models.features import with_feature_vector
from hourcast.queries import learning

JIT_LIMIT_BYTES = 8000


def test_compact_store_vector_codegen_stays_below_jit_limit(spark, tiny_dir, capsys):
    store = learning._features(spark, tiny_dir)
    with_feature_vector(store.scored_rows, store.feature_names).select(
        "features"
    ).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) < JIT_LIMIT_BYTES
