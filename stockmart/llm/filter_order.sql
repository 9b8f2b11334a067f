-- Every order of the filters, one letter at a time: each level adds an unused
-- filter to each prefix and carries the filters applied so far, for every mask
-- of failed filters that occurs. Masks come from the view failure_cells.
WITH RECURSIVE
filters AS (SELECT letter, shiftleft(1, place) AS bit
            FROM (SELECT posexplode(split('ABCDE', '')) AS (place, letter))),
masks AS (SELECT DISTINCT mask FROM failure_cells),
prefixes (step, prefix, letter, bit, before, applied, mask) AS (
  SELECT 0, '', '', 0, 0, 0, mask FROM masks
  UNION ALL
  SELECT step + 1, concat(prefix, f.letter), f.letter, f.bit, applied, applied | f.bit, mask
  FROM prefixes p JOIN filters f ON (p.applied & f.bit) = 0
),
steps AS (
  SELECT c.part, p.step, p.prefix, p.letter,
         sum(if((p.mask & p.applied) = 0, c.documents, 0)) AS kept,
         sum(if((p.mask & p.bit) != 0 AND (p.mask & p.before) = 0, c.documents, 0)) AS removed,
         sum(if((p.mask & p.bit) != 0 AND (p.mask & p.before) != 0, c.documents, 0)) AS redundant,
         sum(if(p.mask = p.bit, c.documents, 0)) AS unique_fails,
         sum(if((p.mask & p.bit) != 0 AND (p.mask & p.before) = 0, c.good, 0)) AS good_lost,
         sum(if((p.mask & p.bit) != 0 AND (p.mask & p.before) = 0, c.toxic, 0)) AS toxic_lost
  FROM prefixes p JOIN failure_cells c ON p.mask = c.mask
  WHERE p.step > 0
  GROUP BY c.part, p.step, p.prefix, p.letter
),
orders AS (SELECT DISTINCT prefix AS filter_order FROM prefixes WHERE step = 5)
SELECT s.part, o.filter_order, s.step, s.kept, s.removed, s.redundant, s.unique_fails,
       s.good_lost, s.toxic_lost,
       sum(s.removed) OVER (PARTITION BY s.part, s.letter) AS shapley
FROM orders o JOIN steps s ON startswith(o.filter_order, s.prefix)
