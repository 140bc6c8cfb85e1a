-- The seven report measures.
sum(monto_pia)::DOUBLE AS pia, sum(monto_pim)::DOUBLE AS pim,
sum(monto_certificado)::DOUBLE AS certificado, sum(monto_comprometido_anual)::DOUBLE AS comp_anual,
sum(monto_comprometido)::DOUBLE AS comprometido, sum(monto_devengado)::DOUBLE AS devengado,
sum(monto_girado)::DOUBLE AS girado
