WITH c AS (
    SELECT DISTINCT event_id AS build_id, commit_sha AS build_commit FROM fleet_lake
    WHERE event_type = 'build' AND event_id IS NOT NULL AND commit_sha IS NOT NULL
), g AS (
    SELECT suite, platform, hardware, build_commit, count(DISTINCT passed) = 2 AS both_ways,
           coalesce(bool_or(flaky), false) AS labelled
    FROM fleet_lake JOIN c ON build_event_id = build_id
    WHERE event_type = 'test_run' AND event_id IS NOT NULL AND passed IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT event_id) > 1
)
SELECT suite, platform, hardware, count(*) AS retested_commits, count(*) FILTER (WHERE both_ways) AS flaky_commits,
       count(*) FILTER (WHERE both_ways AND NOT labelled) AS unlabelled_commits,
       count(*) FILTER (WHERE both_ways) / count(*) AS flaky_share
FROM g GROUP BY ALL
