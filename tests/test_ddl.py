"""Classifying DDL statements of schema events."""

import pytest
from pyspark.sql import functions as F

from rowmirror.operators.ddl import ddl_kind

# made-up DDL statements covering each kind
CASES = [
    ("ALTER TABLE t_member ADD COLUMN vip_level int(11) DEFAULT NULL", "add_column"),
    ("alter table t_pay_order\tadd  (risk_level tinyint(4),\n   risk_tag varchar(64))", "add_column"),
    ("ALTER TABLE `t_wallet` ADD COLUMN `credit_limit` decimal(10,2) COMMENT '授信额度（元）'", "add_column"),
    ("ALTER TABLE t_shop_binding ADD opened_at datetime NULL", "add_column"),
    ("ALTER TABLE user_1 ADD `xx4` varchar(255)", "add_column"),
    ("alter\ttable t add\n\tcolumn c int", "add_column"),
    ("ALTER TABLE t_member ADD INDEX idx_phone (phone_number)", "other_alter"),
    ("ALTER TABLE t ADD UNIQUE KEY uk (a)", "other_alter"),
    ("ALTER TABLE t ADD PRIMARY KEY (a)", "other_alter"),
    ("ALTER TABLE t ADD CONSTRAINT fk FOREIGN KEY (a) REFERENCES u(a)", "other_alter"),
    ("ALTER TABLE t_member MODIFY COLUMN address varchar(2048)", "other_alter"),
    ("ALTER TABLE t_member DROP COLUMN address", "other_alter"),
    ("ALTER TABLE t_member CHANGE address address_line varchar(64)", "other_alter"),
    ("ALTER TABLE t ADD INDEX i (a), ADD COLUMN c int", "add_column"),
    ("TRUNCATE TABLE daily_dump", "non_alter"),
    ("CREATE TABLE tmp (id bigint NOT NULL, payload varchar(255), PRIMARY KEY (id))", "non_alter"),
    ("DROP TABLE tmp", "non_alter"),
    ("ALTER TABLE t RENAME TO u", "other_alter"),
    ("ALTER TABLE t MODIFY c int COMMENT 'please add column x'", "other_alter"),
    ("ALTER TABLE t DROP COLUMN `add`", "other_alter"),
    ("ALTER TABLE t MODIFY c int COMMENT 'it\\'s', ADD `index` int", "add_column"),
]


@pytest.mark.parametrize("ddl,kind", CASES)
def test_ddl_kind(spark, ddl, kind):
    df = spark.createDataFrame([(ddl,)], "ddl string")
    assert df.select(ddl_kind(F.col("ddl")).alias("k")).first()["k"] == kind
