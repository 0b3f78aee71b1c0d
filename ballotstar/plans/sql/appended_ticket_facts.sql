-- Appending in batches gives the facts of all rows together.
-- uses: ticket_facts
SELECT * FROM ticket_facts
