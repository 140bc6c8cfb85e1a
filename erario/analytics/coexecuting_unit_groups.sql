-- Groups of units tied by shared projects, found by passing on the smallest unit seen.
WITH RECURSIVE charges AS (
    SELECT DISTINCT trim(sec_ejec) AS sec_ejec, cui
    FROM (${project_rows}) WHERE trim(sec_ejec) <> ''
),
anchored AS (SELECT sec_ejec, min(sec_ejec) OVER (PARTITION BY cui) AS other FROM charges),
ties AS (FROM anchored UNION SELECT other, sec_ejec FROM anchored),
reached (sec_ejec, origin) AS (
    SELECT sec_ejec, sec_ejec FROM charges
    UNION
    SELECT other, origin FROM reached JOIN ties USING (sec_ejec) WHERE origin < other
),
members AS (SELECT sec_ejec, min(origin) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT sec_ejec) AS group_units, count(DISTINCT cui) AS group_projects
    FROM members JOIN charges USING (sec_ejec)
    GROUP BY ALL
)
FROM members JOIN sizes USING (group_id)
