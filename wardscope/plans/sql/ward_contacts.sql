-- Patients in the same ward at the same time. Overlaps of single movements are cut at every
-- moment at which one begins or ends, so that each stretch of time counts once.
WITH moves AS (
    SELECT DISTINCT subject_id, curr_wardid, intime, outtime FROM transfers
    WHERE curr_wardid IS NOT NULL AND outtime > intime),
meetings AS (
    SELECT DISTINCT a.subject_id, b.subject_id AS contact_id, a.curr_wardid,
           greatest(a.intime, b.intime) AS first, least(a.outtime, b.outtime) AS last
    FROM moves a JOIN moves b ON a.curr_wardid = b.curr_wardid AND a.subject_id <> b.subject_id
        AND a.intime < b.outtime AND b.intime < a.outtime),
cuts AS (
    SELECT subject_id, contact_id, curr_wardid, first AS cut FROM meetings
    UNION SELECT subject_id, contact_id, curr_wardid, last FROM meetings),
pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY subject_id, contact_id, curr_wardid ORDER BY cut) AS next_cut FROM cuts)
SELECT subject_id, contact_id, curr_wardid, min(cut) AS first_contact,
       sum(epoch_us(next_cut) - epoch_us(cut)) / 3600000000.0 AS hours_together
FROM pieces p
WHERE EXISTS (SELECT 1 FROM meetings o WHERE o.subject_id = p.subject_id AND o.contact_id = p.contact_id
              AND o.curr_wardid = p.curr_wardid AND o.first <= p.cut AND p.next_cut <= o.last)
GROUP BY subject_id, contact_id, curr_wardid
