-- uses: bookings, alias_links
WITH worked AS (FROM bookings WHERE work_date IS NOT NULL AND hours > 0)
SELECT entry_id, email, work_date, booked_hours, recorded_at
FROM worked p
WHERE email IS NOT NULL AND NOT EXISTS (
    FROM worked s JOIN alias_links link USING (alias)
    WHERE link.email = p.email AND s.work_date = p.work_date
        AND abs(epoch_us(s.recorded_at) - epoch_us(p.recorded_at)) <= 168 * 3600000000
)
