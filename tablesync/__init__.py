"""tablesync: keep analytical tables in step with relational sources on Spark.

A sync run extracts a full or incremental batch from a source table, selects
the rows newer than a stored high-water mark, normalises and casts the batch
with Spark SQL, and loads it into a partitioned or unpartitioned target by one
of four load modes:

* partitioned upsert: purge every target row whose key arrives, add the batch;
* partitioned reload: the same purge, and the batch replaces the partitions it covers;
* append and keep latest: append, then keep the newest rows per group or key;
* full replace: the table becomes the batch.

Everything is expressed with the DataFrame and SQL APIs so that Catalyst pushes
the mark predicate into the source scan, prunes partitions of the target and
picks join strategies; only partition values, marks and audit counts ever
reach the Spark driver.
"""

from tablesync.session import work_root, new_work_dir

__all__ = ["work_root", "new_work_dir"]
