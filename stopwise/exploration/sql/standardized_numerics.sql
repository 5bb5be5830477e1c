-- uses: exploration_frame
WITH scores AS (
    SELECT
        assignation_id, service_id,
        if(
            stddev_pop(COLUMNS('^.*_driver$')) OVER () < 1e-12, 0,
            (COLUMNS('^.*_driver$') - avg(COLUMNS('^.*_driver$')) OVER ()) / stddev_pop(COLUMNS('^.*_driver$')) OVER ()
        ) AS 'z_\0'
    FROM exploration_frame
)
SELECT assignation_id, service_id, if(abs(COLUMNS('^z_')) <= 1e-9, 0, COLUMNS('^z_')) FROM scores
