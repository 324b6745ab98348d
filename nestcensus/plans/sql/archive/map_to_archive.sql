-- uses: event_core, occurrence_extension
SELECT * FROM event_core JOIN occurrence_extension USING (eventID)
