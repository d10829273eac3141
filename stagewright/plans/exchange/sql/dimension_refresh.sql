SELECT manager_id, name, team, printf('(%s,%s, %s)', texts[1], texts[2], texts[3]) AS sql_tuple
FROM (
    SELECT *, [coalesce('''' || replace(replace(v, '\', '\\'), '''', '''''') || '''', 'NULL')
               FOR v IN [manager_id, name, team]] AS texts
    FROM raw_managers
)
