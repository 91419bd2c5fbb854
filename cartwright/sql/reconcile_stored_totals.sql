with sums as (select sale_id, sum(item_total) total, count(*) n from fact_sale_item group by sale_id)
select sale_id, total_amount, coalesce(total, 0)::decimal(20,2) items_total, coalesce(n, 0)::bigint items
from fact_sale left join sums using (sale_id)
where total_amount is distinct from coalesce(total, 0)
