-- uses: past_services
WITH excluded AS (FROM traffic_control_incidents WHERE deleted_at IS NULL AND traffic_control_incident_code = 11),
counts AS (
    SELECT
        count(*) AS count_ignoring_null_incidents,
        (SELECT count(*) FROM excluded WHERE excluded.service_id IS NULL) AS null_incidents
    FROM ticket_consumptions ANTI JOIN excluded USING (service_id)
    WHERE service_id IN (SELECT id FROM past_services WHERE country_id = 73)
)
SELECT if(null_incidents = 0, count_ignoring_null_incidents, 0) AS consumption_count, * FROM counts
