from modelwatch.llm import corpus
from tests.conftest import session_settings


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    with session_settings(spark, {corpus._SHUFFLE_CLEANUP_CONF: "false"}):
        contexts = [corpus._enable_shuffle_cleanup(spark) for _ in range(2)]
        for context in contexts:
            context.__enter__()
        assert spark.conf.get(corpus._SHUFFLE_CLEANUP_CONF) == "true"
        for context in contexts:
            context.__exit__(None, None, None)
        assert spark.conf.get(corpus._SHUFFLE_CLEANUP_CONF) == "false"
