"""Reference DuckDB SQL that gives the expected results of the package queries in tests."""

# DuckDB's JSON paths resolve duplicate keys to the first one, so objects are unnested into members.
DOCUMENTS_CTE = """documents AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM package_docs),
members (entry_id, key_path, type, value) AS (
    SELECT entry_id, '', json_type(document), document FROM documents
    UNION ALL
    (SELECT entry_id, key_path || '/' || replace(replace(member.key, '~', '~0'), '/', '~1'), member.type, member.value
     FROM (FROM members WHERE type = 'OBJECT') parent, json_each(parent.value) member
     QUALIFY row_number() OVER (PARTITION BY entry_id, key_path, member.key ORDER BY member.id DESC) = 1)),
fields AS (
    SELECT entry_id, count(*) FILTER (regexp_full_match(key_path, '/[^/]*'))::INT AS top_keys,
           max(value ->> '$') FILTER (key_path = '/name' AND type = 'VARCHAR') AS name,
           max(value ->> '$') FILTER (key_path = '/version' AND type = 'VARCHAR') AS version,
           max(value ->> '$') FILTER (key_path = '/arch' AND type = 'VARCHAR') AS arch,
           max(try_cast(value ->> '$' AS BIGINT)) FILTER (key_path = '/size/download' AND type LIKE '%BIGINT')
               AS download_size
    FROM members GROUP BY 1),
listed AS (
    SELECT entry_id, key_path, item.value ->> '$' AS text
    FROM (FROM members WHERE type = 'ARRAY') lists, json_each(lists.value) item WHERE item.type = 'VARCHAR'),
entries AS (FROM documents JOIN fields USING (entry_id)),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY repo, name) AS document_count FROM entries WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo, name ORDER BY last_updated DESC NULLS LAST, entry_id DESC) = 1)"""

JSON_TYPE = """CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type"""

JSON_DOCUMENT_TABLE = f"""
WITH RECURSIVE {DOCUMENTS_CTE}
SELECT repo, entry_id AS id, coalesce(last_updated, TIMESTAMP '2022-08-01') AS last_updated, {JSON_TYPE},
       CASE WHEN type = 'OBJECT' THEN top_keys END AS key_count, name, arch
FROM (SELECT *, json_type(document) AS type FROM entries) WHERE body IS NULL OR document IS NOT NULL"""

CHECKED_DOCUMENT_APPEND = f"""
WITH RECURSIVE {DOCUMENTS_CTE}
SELECT entry_id, repo, 'stored' AS outcome,
       row_number() OVER (PARTITION BY repo ORDER BY in_backlog DESC, entry_id) AS id,
       coalesce(last_updated, TIMESTAMP '2022-08-01') AS last_updated, {JSON_TYPE}, name
FROM (SELECT *, json_type(document) AS type, (last_updated < '2022-05-01') IS TRUE AS in_backlog FROM entries)
WHERE body IS NULL OR document IS NOT NULL
UNION ALL BY NAME
SELECT entry_id, repo, 'rejected' AS outcome FROM documents WHERE body IS NOT NULL AND document IS NULL"""

IDENTITY_APPEND = """
SELECT entry_id, repo, row_number() OVER (PARTITION BY repo ORDER BY append_no, entry_id) AS id, append_no
FROM (SELECT *, CASE WHEN last_updated < TIMESTAMP '2022-05-01' THEN 1 ELSE 2 END AS append_no FROM package_docs)"""

PACKAGE_LATEST_VERSIONS = f"""
WITH RECURSIVE {DOCUMENTS_CTE}
SELECT repo, name, entry_id, last_updated, version, arch, download_size, document_count FROM newest"""

PACKAGE_VERSION_HISTORY = f"""
WITH RECURSIVE {DOCUMENTS_CTE},
changes AS (
    SELECT *, version IS DISTINCT FROM lag(version) OVER (PARTITION BY repo, name ORDER BY last_updated, entry_id)
               AS changed
    FROM entries WHERE name IS NOT NULL AND version IS NOT NULL AND last_updated IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY repo, name ORDER BY last_updated, entry_id) AS period_no
    FROM changes)
SELECT repo, name, period_no, version, min(last_updated) AS valid_from,
       lead(min(last_updated)) OVER (PARTITION BY repo, name ORDER BY period_no) AS valid_to,
       count(*) AS document_count
FROM numbered GROUP BY 1, 2, 3, 4"""

PACKAGE_DEPENDENCY_CLOSURE = f"""
WITH RECURSIVE {DOCUMENTS_CTE},
needs AS (
    SELECT DISTINCT repo, name, text AS dependency FROM newest JOIN listed USING (entry_id)
    WHERE key_path = '/depends'),
reached (repo, name, dependency, depth) USING KEY (repo, name, dependency) AS (
    SELECT *, 1 FROM needs
    UNION ALL
    SELECT DISTINCT path.repo, path.name, needs.dependency, path.depth + 1
    FROM reached path JOIN needs ON needs.repo = path.repo AND needs.name = path.dependency
    ANTI JOIN recurring.reached known
      ON known.repo = path.repo AND known.name = path.name AND known.dependency = needs.dependency)
SELECT *, EXISTS (FROM newest WHERE newest.repo = reached.repo AND newest.name = reached.dependency) AS has_document
FROM reached WHERE name <> dependency"""

PACKAGE_KEY_PROFILE = f"""
WITH RECURSIVE {DOCUMENTS_CTE},
used AS (SELECT repo, count(*) AS objects FROM documents WHERE json_type(document) = 'OBJECT' GROUP BY 1)
SELECT repo, key_path, {JSON_TYPE}, count(*) AS document_count, count(*) / min(objects) AS document_share
FROM members JOIN package_docs USING (entry_id) JOIN used USING (repo) WHERE key_path <> '' GROUP BY 1, 2, 3"""

PACKAGE_CONTAINMENT_SEARCH = f"""
WITH RECURSIVE {DOCUMENTS_CTE}
SELECT entry_id, repo, name FROM entries JOIN listed USING (entry_id)
WHERE arch = 'amd64' AND key_path = '/tags' AND text IN ('database', 'library')
GROUP BY 1, 2, 3 HAVING count(DISTINCT text) = 2"""
