-- uses: weekly_scorecard
SELECT
    project_id, section, correct_family,
    errors_coordinates + errors_levels + errors_navisworks + errors_ws_links
        + errors_checking_parameters AS total_errors
FROM weekly_scorecard
