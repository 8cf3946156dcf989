-- The encounters whose provider and provider's specialty exist.
SELECT encounters.*, specialty_name
FROM encounters JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
