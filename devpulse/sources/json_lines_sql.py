"""SQL (DuckDB dialect) stating the expected answers for the JSON Lines export checks, over ``pr_json_lines``.

DuckDB's JSON functions judge validity and value types independently of
Spark's variant parser, which makes them a useful cross-check.
"""

from devpulse.plans.model_sql import ts

# One stripped line: one leading byte-order mark and surrounding white space removed.
STRIPPED = r"regexp_replace(regexp_replace(text, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g')"

_WHOLE = "('UBIGINT', 'BIGINT')"


def _fits(path: str, kind: str, j: str = "s") -> str:
    t = f"json_type({j}, '{path}')"
    if kind == "whole":
        ok = f"({t} IN {_WHOLE} AND TRY_CAST(json_extract_string({j}, '{path}') AS BIGINT) IS NOT NULL)"
    elif kind == "text":
        ok = f"{t} = 'VARCHAR'"
    else:
        ok = f"{t} = 'BOOLEAN'"
    return f"({t} IS NULL OR {t} = 'NULL' OR {ok})"


_TOP = {"id": "whole", "number": "whole", "comments": "whole", "commits": "whole", "additions": "whole",
        "deletions": "whole", "changed_files": "whole", "node_id": "text", "state": "text", "title": "text",
        "created_at": "text", "updated_at": "text", "closed_at": "text", "merged_at": "text", "draft": "flag"}
_USER = {"id": "whole", "login": "text", "type": "text"}
_MILESTONE = {"id": "whole", "number": "whole", "title": "text", "state": "text", "due_on": "text"}
_LABEL = {"id": "whole", "description": "text", "name": "text", "color": "text", "node_id": "text",
          "url": "text", "default": "flag"}


def _object_ok(prefix: str, fields: dict, j: str = "s") -> str:
    return " AND ".join(_fits(f"{prefix}.{k}", v, j) for k, v in fields.items())


def _nested_ok(path: str, fields: dict) -> str:
    t = f"json_type(s, '{path}')"
    return f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'OBJECT' AND {_object_ok(path, fields)}))"


_LABELS_OK = (
    "(json_type(s, '$.labels') IS NULL OR json_type(s, '$.labels') = 'NULL' OR "
    "(json_type(s, '$.labels') = 'ARRAY' AND len(list_filter(json_extract(s, '$.labels[*]'), lambda e: NOT ("
    "json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND " + _object_ok("$", _LABEL, "e") + "))))"
    " = 0))"
)

CLASSIFIED_CTE = f"""classified AS (
  SELECT line_id, file_name, line_no, exported_at, s,
         CASE WHEN s = '' THEN 'blank'
              WHEN NOT json_valid(s) THEN 'malformed'
              WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
              WHEN NOT ({_object_ok('$', _TOP)} AND {_nested_ok('$.user', _USER)}
                        AND {_nested_ok('$.milestone', _MILESTONE)} AND {_LABELS_OK}) THEN 'type_mismatch'
         END AS reason
  FROM (SELECT *, {STRIPPED} AS s FROM pr_json_lines) l)"""

RECORD_STRUCTURE = (
    '{"id":"BIGINT","number":"BIGINT","node_id":"VARCHAR","state":"VARCHAR","title":"VARCHAR",'
    '"created_at":"VARCHAR","updated_at":"VARCHAR","closed_at":"VARCHAR","merged_at":"VARCHAR",'
    '"draft":"BOOLEAN","comments":"BIGINT","commits":"BIGINT","additions":"BIGINT","deletions":"BIGINT",'
    '"changed_files":"BIGINT","user":{"id":"BIGINT","login":"VARCHAR","type":"VARCHAR"},'
    '"milestone":{"id":"BIGINT","number":"BIGINT","title":"VARCHAR","state":"VARCHAR","due_on":"VARCHAR"},'
    '"labels":[{"id":"BIGINT","description":"VARCHAR","name":"VARCHAR","color":"VARCHAR","node_id":"VARCHAR",'
    '"url":"VARCHAR","default":"BOOLEAN"}]}'
)

GOOD_CTE = f"""good AS (
  SELECT line_id, file_name, line_no, exported_at, s, from_json(s, '{RECORD_STRUCTURE}') AS r
  FROM classified WHERE reason IS NULL)"""

RECORD_FIELDS = ("id, number, node_id, state, title, created_at, updated_at, closed_at, merged_at, draft, comments, "
                 "commits, additions, deletions, changed_files, \"user\", milestone, labels")

READ_PR_JSON_EXPORT_SQL = f"""
WITH {CLASSIFIED_CTE}, {GOOD_CTE}
SELECT line_id, file_name, line_no, exported_at, r.* FROM good"""

QUARANTINE_PR_JSON_LINES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT line_id, file_name, line_no, reason FROM classified WHERE reason IS NOT NULL"""


def _leaf(name: str, kind: str, table: str = "objects", prefix: str = "") -> str:
    path = "$." + name
    t = f"json_type(s, '{path}')"
    txt = f"json_extract_string(s, '{path}')"
    if kind == "whole":
        fit = (f"(({t} IN {_WHOLE} AND TRY_CAST({txt} AS BIGINT) IS NOT NULL) OR "
               f"({t} = 'VARCHAR' AND regexp_full_match({txt}, '[+-]?[0-9]+') AND TRY_CAST({txt} AS BIGINT) IS NOT NULL))")
    elif kind == "flag":
        fit = f"{t} = 'BOOLEAN'"
    elif kind == "time":
        fit = f"({t} = 'VARCHAR' AND {ts(txt)} IS NOT NULL)"
    else:
        fit = f"{t} = 'VARCHAR'"
    present = f"({t} IS NOT NULL AND {t} <> 'NULL')"
    return (f"SELECT '{prefix}{name}' AS column_name, count(*) FILTER (WHERE {present}) AS checked, "
            f"count(*) FILTER (WHERE {present} AND NOT {fit}) AS misfits FROM {table}")


_TIMES = ("created_at", "updated_at", "closed_at", "merged_at")

_LEAVES = [*[_leaf(n, "time" if n in _TIMES else k) for n, k in _TOP.items()],
           *[_leaf(f"user.{n}", k) for n, k in _USER.items()],
           *[_leaf(f"milestone.{n}", k) for n, k in _MILESTONE.items()],
           *[_leaf(n, k, "label_elements", "labels.") for n, k in _LABEL.items()]]

TYPE_CONFORMANCE_PR_JSON_SQL = f"""
WITH {CLASSIFIED_CTE}, objects AS (SELECT s FROM classified WHERE reason IS NULL OR reason = 'type_mismatch'),
label_elements AS (SELECT unnest(json_extract(s, '$.labels[*]')) AS s FROM objects WHERE json_type(s, '$.labels') = 'ARRAY')
""" + "\nUNION ALL\n".join(_LEAVES)
