"""DuckDB reference SQL for the manifest queries with exact results, used for comparison in tests."""

MANIFEST = """
SELECT file_path, split_part(file_path, '/', 2) AS label, split_part(file_path, '/', 3) AS file_name
FROM scan_files
WHERE regexp_full_match(file_path, 'data/[^/]+/[^/]+') AND label != 'train_test_val'
"""

CLASS_COUNTS = f"""
SELECT label, count(*) AS file_count, count(*) / sum(count(*)) OVER () AS share,
       file_count * 4 // 5 AS train_count, (file_count - train_count) // 2 AS test_count,
       file_count - train_count - test_count AS val_count
FROM ({MANIFEST})
GROUP BY label
"""

LABEL_ENCODING = f"""
SELECT file_path, label, class_index, [(index = class_index)::INT FOR index IN range(classes)] AS one_hot
FROM (
    SELECT *, (dense_rank() OVER (ORDER BY label) - 1)::INT AS class_index,
           count(DISTINCT label) OVER () AS classes
    FROM ({MANIFEST})
)
"""
