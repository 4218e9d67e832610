from ledgerworks.session import CHANGELOG_CONF, ROCKSDB_PROVIDER, STATE_STORE_CONF, scratch_root


def test_streaming_state_is_kept_in_rocksdb_with_changelog(spark):
    assert spark.conf.get(STATE_STORE_CONF) == ROCKSDB_PROVIDER
    assert spark.conf.get(CHANGELOG_CONF) == "true"


def test_scratch_root_follows_checkpoint_setting(spark):
    assert scratch_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
