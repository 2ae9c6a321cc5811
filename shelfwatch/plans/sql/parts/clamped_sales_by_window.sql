-- Every eligible sale interval clamped to every window. The length is null where it doesn't count.
SELECT *, coalesce(date_end, 'infinity') AS end_or_never,
       if(date_start < date_from AND end_or_never > date_from AND end_or_never <> date_to,
          date_trunc('hour', date_from), date_start) AS new_start,
       if(date_start < date_to AND end_or_never > date_to, date_trunc('hour', date_to), date_end) AS new_end,
       if(new_start >= date_from AND new_end <= date_to, epoch_us(new_end) - epoch_us(new_start), NULL) AS sale_micros
FROM $eligible_sales, windows
