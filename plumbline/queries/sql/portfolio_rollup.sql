-- uses: weekly_scorecard
SELECT
    ['project', 'section', 'all'][grouping(project_id, section)] AS grain,
    project_id, section,
    count(*) AS scorecard_rows,
    coalesce(sum(errors_coordinates), 0)::BIGINT AS errors_coordinates,
    coalesce(sum(errors_levels), 0)::BIGINT AS errors_levels,
    coalesce(sum(errors_navisworks), 0)::BIGINT AS errors_navisworks,
    coalesce(sum(errors_ws_links), 0)::BIGINT AS errors_ws_links,
    coalesce(sum(errors_checking_parameters), 0)::BIGINT AS errors_checking_parameters,
    avg(correct_family) FILTER (section NOT IN ('РФ', 'КФ')) AS mean_correct_family
FROM weekly_scorecard
GROUP BY GROUPING SETS ((project_id), (section), ())
