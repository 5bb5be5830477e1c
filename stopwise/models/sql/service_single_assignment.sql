WITH offers AS (
    SELECT service_id, list(offer ORDER BY modified DESC NULLS LAST, id DESC) AS every
    FROM service_assignation AS offer GROUP BY service_id
),
split AS (SELECT *, [offer FOR offer IN every IF offer.status = 1] AS taken FROM offers)
SELECT
    id AS service_id, coalesce(len(every), 0) AS assignation_count, coalesce(len(taken), 0) AS accepted_count,
    every[1].id AS latest_assignation_id, every[1].driver AS latest_driver,
    every[1].vehicle AS latest_vehicle, every[1].provider AS latest_provider,
    taken[1].id AS accepted_assignation_id, taken[1].driver AS accepted_driver,
    taken[1].vehicle AS accepted_vehicle, taken[1].provider AS accepted_provider
FROM services LEFT JOIN split ON service_id = id
