"""DuckDB reference queries for the source code jobs."""

LINES_CTE = """
files AS (SELECT DISTINCT repo_name, file_path, string_split(file_content, chr(10)) AS parts FROM source_files),
lines AS (SELECT repo_name, file_path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM files),
java AS (SELECT * FROM lines WHERE ends_with(file_path, '.java'))"""


def _package_prefixes_sql(keyword: str) -> str:
    name = (
        f"trim(split_part(line[{len(keyword) + 1}:], ';', 1), ' ' || chr(9) || chr(13))"
    )
    parts = f"string_split({name}, '.')"
    return f"""unnest(IF(contains(line, ';'),
        [array_to_string({parts}[1:i + 1], '.') FOR i IN range(len({parts}))], []))"""


RANKED_USES_CTE = f"""
ranked AS (
    SELECT package, count(*) AS uses, (row_number() OVER (ORDER BY uses DESC, package))::INT AS use_rank
    FROM (SELECT {_package_prefixes_sql("import")} AS package FROM java WHERE starts_with(line, 'import'))
    WHERE package != '' GROUP BY package)"""

GREP_IMPORT_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT repo_name, file_path, line_no::INT AS line_no, IF(ends_with(line, chr(13)), line[:-2], line) AS line_text
FROM java WHERE starts_with(line, 'import')"""

POPULAR_PACKAGES_SQL = (
    f"WITH {LINES_CTE}, {RANKED_USES_CTE} SELECT * FROM ranked WHERE use_rank <= 5"
)

PACKAGES_NEEDING_HELP_SQL = f"""
WITH {LINES_CTE}, {RANKED_USES_CTE},
notes AS (
    SELECT arg_max(java.line, line_no) FILTER (starts_with(java.line, 'package')) AS line,
           count(*) FILTER (contains(java.line, 'TODO') OR contains(java.line, 'FIXME')) AS n
    FROM java GROUP BY repo_name, file_path),
help AS (
    SELECT package, sum(n)::BIGINT AS help_lines FROM (SELECT {_package_prefixes_sql("package")} AS package, n FROM notes)
    GROUP BY package)
SELECT package, uses, help_lines, ln(uses) * ln(help_lines) AS score
FROM ranked JOIN help USING (package) WHERE use_rank <= 1000 AND uses > 1 AND help_lines > 1"""

TABS_VERSUS_SPACES_SQL = f"""
WITH {LINES_CTE},
indents AS (
    SELECT file_path, count(*) FILTER (starts_with(line, chr(9))) AS t, count(*) FILTER (starts_with(line, ' ')) AS s
    FROM lines GROUP BY repo_name, file_path HAVING t > 10 OR s > 10)
SELECT IF(contains(file_path, '.'), string_split(file_path, '.')[-1], NULL) AS extension, count(*) AS num_files,
       sum(t + s)::BIGINT AS num_lines, count(*) FILTER (t > s) AS tabs, count(*) FILTER (s > t) AS spaces,
       round(ln((spaces + 1) / (tabs + 1)), 5) AS lratio
FROM indents GROUP BY 1 ORDER BY num_files DESC, extension NULLS LAST LIMIT 100"""
